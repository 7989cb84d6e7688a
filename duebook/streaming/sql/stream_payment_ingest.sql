SELECT make_timestamp(epoch_us(event_time))::DATE AS event_day,
       CASE WHEN loan_id IS NULL OR month_number IS NULL OR due_date IS NULL OR emi_amount IS NULL
                THEN 'Rejected'
            WHEN paid_date IS NULL THEN 'Missed' WHEN paid_date > due_date THEN 'Late'
            ELSE 'On-Time' END AS outcome,
       count(*) AS event_count, coalesce(sum(emi_amount), 0) AS total_amount
FROM (SELECT DISTINCT * FROM payment_events)
GROUP BY ALL
