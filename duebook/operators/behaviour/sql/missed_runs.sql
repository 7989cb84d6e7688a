WITH numbered AS (
    SELECT *, row_number() OVER in_order AS place, lead(payment_status) OVER in_order AS following
    FROM emi_payments
    WINDOW in_order AS (PARTITION BY loan_id ORDER BY month_number, emi_id)
),
misses AS (
    SELECT *, place - row_number() OVER (PARTITION BY loan_id ORDER BY place) AS run
    FROM numbered
    WHERE payment_status = 'Missed'
)
SELECT first(emi_id ORDER BY place) AS first_emi_id, loan_id, min(month_number) AS start_month,
       max(month_number) AS end_month, count(*) AS run_length, sum(emi_amount) AS missed_amount,
       last(following ORDER BY place) AS next_status
FROM misses
GROUP BY loan_id, run
