WITH notices AS (
    SELECT loan_id, month_number, min(event_time) AS notice_time
    FROM payment_events
    WHERE paid_date IS NULL
    GROUP BY ALL
)
SELECT loan_id, month_number, notice_time, min(event_time) FILTER (
    paid_date IS NOT NULL
    AND epoch_us(event_time) - epoch_us(notice_time) BETWEEN 1 AND 30 * 86400000000
) AS recovered_time
FROM notices JOIN payment_events USING (loan_id, month_number)
GROUP BY ALL
