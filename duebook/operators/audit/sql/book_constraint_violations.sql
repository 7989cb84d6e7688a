WITH nulls AS (
    SELECT 'customers' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM customers) ON COLUMNS(*)
    )
    UNION ALL SELECT 'loans', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loans) ON COLUMNS(*)
    )
    UNION ALL SELECT 'emi_payments', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM emi_payments) ON COLUMNS(*)
    )
)
SELECT table_name, 'not_null:' || name AS rule, value AS violations
FROM nulls WHERE name NOT IN ('record_no', 'paid_date', 'days_late')
UNION ALL SELECT 'customers', 'primary_key', count(customer_id) - count(DISTINCT customer_id)
FROM customers
UNION ALL SELECT 'loans', 'primary_key', count(loan_id) - count(DISTINCT loan_id) FROM loans
UNION ALL SELECT 'emi_payments', 'primary_key', count(emi_id) - count(DISTINCT emi_id)
FROM emi_payments
UNION ALL SELECT 'loans', 'foreign_key', count(customer_id)
FROM loans ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'emi_payments', 'foreign_key', count(loan_id)
FROM emi_payments ANTI JOIN loans USING (loan_id)
