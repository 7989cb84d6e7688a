WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY disbursed_date) - 1 AS earlier_loans
    FROM loans
),
owned AS (SELECT customer_id, due_date, payment_status FROM emi_payments JOIN loans USING (loan_id))
SELECT loan_id, earlier_loans, count(due_date) AS earlier_emis,
       count(*) FILTER (payment_status = 'Missed') AS earlier_missed,
       (min(disbursed_date - due_date) FILTER (payment_status = 'Missed'))::INT AS days_since_miss
FROM ranked LEFT JOIN owned ON owned.customer_id = ranked.customer_id AND due_date < disbursed_date
GROUP BY ALL
