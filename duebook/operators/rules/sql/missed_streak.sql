WITH walked AS (
    SELECT *, sum(if(payment_status = 'Missed', 1, -1))
                  OVER (PARTITION BY loan_id ORDER BY month_number, emi_id) AS height
    FROM emi_payments
),
floored AS (
    SELECT *, height - least(0, min(height)
                  OVER (PARTITION BY loan_id ORDER BY month_number, emi_id)) AS streak
    FROM walked
)
SELECT emi_id, loan_id,
       (lag(streak, 1, 0) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id))::BIGINT
           AS streak_before,
       streak::BIGINT AS streak_after
FROM floored
