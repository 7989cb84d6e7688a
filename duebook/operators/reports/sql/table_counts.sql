SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'emi_payments', count(*) FROM emi_payments
