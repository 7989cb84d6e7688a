SELECT window_start, city, count(*) AS event_count, count(*) - count(paid_date) AS unpaid_count,
       100 * unpaid_count / event_count AS unpaid_pct
FROM (
    SELECT DISTINCT event_id, loan_id, paid_date,
           make_timestamp(epoch_us(event_time))::DATE - unnest(range(7))::INT AS window_start
    FROM payment_events
)
JOIN loans USING (loan_id) JOIN customers USING (customer_id)
GROUP BY 1, 2
