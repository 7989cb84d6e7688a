SELECT loan_id, event_time AS silent_since,
       lead(event_time) OVER (PARTITION BY loan_id ORDER BY event_time) AS resumed_at
FROM (SELECT DISTINCT loan_id, event_time, max(event_time) OVER () AS feed_end FROM payment_events)
WHERE loan_id IS NOT NULL
QUALIFY epoch_us(coalesce(resumed_at, feed_end)) - epoch_us(event_time) > 50 * 86400000000
