SELECT customer_id, max(misses) AS worst_missed_count, min(due_date) AS first_flag_date
FROM (
    SELECT customer_id, due_date, count(*) OVER (
        PARTITION BY customer_id ORDER BY due_date RANGE INTERVAL 179 DAYS PRECEDING
    ) AS misses
    FROM emi_payments JOIN loans USING (loan_id)
    WHERE payment_status = 'Missed'
)
WHERE misses >= 2
GROUP BY customer_id
