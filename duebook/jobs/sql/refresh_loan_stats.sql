SELECT loan_id, count(*) AS total_emis,
       count(*) FILTER (payment_status = 'Missed') AS missed_count,
       count(*) FILTER (payment_status = 'Late') AS late_count,
       avg(days_late) FILTER (payment_status = 'Late') AS avg_days_late,
       min(month_number) FILTER (payment_status = 'Missed') AS first_missed_month,
       last(payment_status ORDER BY month_number, emi_id) AS last_status
FROM emi_payments
GROUP BY loan_id
