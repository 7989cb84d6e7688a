WITH misses AS (
    SELECT *,
           row_number() OVER (PARTITION BY loan_id ORDER BY month_number DESC, emi_id DESC) AS back
    FROM emi_payments
    QUALIFY payment_status = 'Missed'
),
active AS (
    SELECT loan_id, customer_id,
           count(*) FILTER (loan_status = 'Defaulted') OVER (PARTITION BY customer_id)
               AS other_defaults
    FROM loans
    QUALIFY loan_status = 'Active'
)
SELECT loan_id, customer_id, count(*) FILTER (back <= 6) AS recent_missed,
       count(*) FILTER (month_number <= 3) > 0 AS early_miss, other_defaults,
       coalesce(sum(emi_amount), 0) AS missed_amount
FROM active LEFT JOIN misses USING (loan_id)
GROUP BY loan_id, customer_id, other_defaults
HAVING recent_missed >= 2 OR early_miss OR other_defaults > 0
