-- The number of rows and the sum of the amounts in each table of the book.
SELECT 'customers' AS table_name, count(*) AS row_count,
       coalesce(sum(monthly_income), 0)::DECIMAL(38, 2) AS amount_total
FROM customers
UNION ALL SELECT 'loans', count(*), coalesce(sum(loan_amount), 0)::DECIMAL(38, 2) FROM loans
UNION ALL SELECT 'emi_payments', count(*), coalesce(sum(emi_amount), 0) FROM emi_payments
