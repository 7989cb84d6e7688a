WITH customers AS (SELECT DISTINCT * FROM staged_customers),
loans AS (SELECT DISTINCT * FROM staged_loans),
emi_payments AS (SELECT DISTINCT * FROM staged_payments)
SELECT 'staged_' || replace(table_name, 'emi_', '') AS table_name, rule, violations
FROM ($book_constraint_violations)
