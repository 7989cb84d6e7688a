WITH new_customers AS (
    SELECT * EXCLUDE (record_no, reason) FROM ($sound_customers) WHERE reason IS NULL
),
all_customers AS (
    FROM customers ANTI JOIN new_customers USING (customer_id) UNION ALL FROM new_customers
),
new_loans AS (
    SELECT * EXCLUDE (record_no, reason)
    FROM ($sound_loans) SEMI JOIN all_customers USING (customer_id)
    WHERE reason IS NULL
),
all_loans AS (FROM loans ANTI JOIN new_loans USING (loan_id) UNION ALL FROM new_loans),
new_payments AS (
    SELECT * EXCLUDE (record_no, reason)
    FROM ($sound_payments) SEMI JOIN all_loans USING (loan_id)
    WHERE reason IS NULL
),
all_payments AS (
    FROM emi_payments ANTI JOIN new_payments USING (emi_id) UNION ALL FROM new_payments
),
counts (table_name, row_count, amount, stored, offered, accepted, unchanged) AS (
    SELECT 'customers', count(*), sum(monthly_income)::DECIMAL(38, 2),
           (SELECT count(*) FROM customers),
           (SELECT count(DISTINCT record_no) FROM staged_customers),
           (SELECT count(*) FROM new_customers),
           (SELECT count(*) FROM (FROM customers INTERSECT FROM new_customers))
    FROM all_customers
    UNION ALL
    SELECT 'loans', count(*), sum(loan_amount)::DECIMAL(38, 2),
           (SELECT count(*) FROM loans), (SELECT count(DISTINCT record_no) FROM staged_loans),
           (SELECT count(*) FROM new_loans),
           (SELECT count(*) FROM (FROM loans INTERSECT FROM new_loans))
    FROM all_loans
    UNION ALL
    SELECT 'emi_payments', count(*), sum(emi_amount),
           (SELECT count(*) FROM emi_payments),
           (SELECT count(DISTINCT record_no) FROM staged_payments),
           (SELECT count(*) FROM new_payments),
           (SELECT count(*) FROM (FROM emi_payments INTERSECT FROM new_payments))
    FROM all_payments
)
SELECT table_name, row_count - stored AS inserted, accepted - inserted - unchanged AS updated,
       unchanged, offered - accepted AS rejected, row_count, coalesce(amount, 0) AS amount_total
FROM counts
