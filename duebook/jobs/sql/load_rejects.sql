$loaded_tables
SELECT 'staged_customers' AS table_name, record_no, coalesce(reason, 'orphan') AS reason
FROM ($sound_customers) ANTI JOIN customers USING (record_no)
UNION ALL SELECT 'staged_loans', record_no, coalesce(reason, 'orphan')
FROM ($sound_loans) ANTI JOIN loans USING (record_no)
UNION ALL SELECT 'staged_payments', record_no, coalesce(reason, 'orphan')
FROM ($sound_payments) ANTI JOIN emi_payments USING (record_no)
