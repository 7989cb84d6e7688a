WITH numbered AS (
    SELECT loan_id, customer_id, row_number() OVER (ORDER BY customer_id, loan_id) AS number
    FROM loans
)
SELECT 'loans' AS table_name, loan_id AS old_id, number AS new_id, customer_id AS parent_id
FROM numbered
UNION ALL
SELECT 'emi_payments', emi_id, row_number() OVER (ORDER BY number, month_number, emi_id), number
FROM emi_payments JOIN numbered USING (loan_id)
