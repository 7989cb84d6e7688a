WITH overdue AS (
    SELECT loan_id, due_date, emi_amount AS amount FROM emi_payments
    WHERE due_date < DATE '2026-06-01' AND coalesce(paid_date > DATE '2026-06-01', true)
),
per_loan AS (
    SELECT loan_id, coalesce(sales_zone, 'Unknown') AS sales_zone, count(due_date) AS emis,
           DATE '2026-06-01' - min(due_date) AS days, coalesce(sum(amount), 0) AS amount
    FROM loans LEFT JOIN overdue USING (loan_id) LEFT JOIN customers USING (customer_id)
    LEFT JOIN service_cities USING (city)
    WHERE loan_status = 'Active'
    GROUP BY 1, 2
)
SELECT sales_zone,
       CASE WHEN days > 90 THEN '91+' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
            WHEN days > 0 THEN '1-30' ELSE 'Current' END AS age_bucket,
       count(*) AS total_loans, sum(emis)::BIGINT AS overdue_emis, sum(amount) AS overdue_amount
FROM per_loan
GROUP BY ALL
