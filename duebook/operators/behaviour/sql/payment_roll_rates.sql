WITH neighbours AS (
    SELECT loan_category, payment_status AS from_status,
           lead(payment_status) OVER in_order AS to_status,
           lead(month_number::BIGINT) OVER in_order - month_number AS months_apart
    FROM emi_payments JOIN loans USING (loan_id)
    WINDOW in_order AS (PARTITION BY loan_id ORDER BY month_number, emi_id)
)
SELECT loan_category, from_status, to_status, count(*) AS moves,
       100 * moves / sum(moves) OVER (PARTITION BY loan_category, from_status) AS roll_rate_pct
FROM neighbours
WHERE months_apart = 1
GROUP BY 1, 2, 3
