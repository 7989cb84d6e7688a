SELECT DISTINCT event_id, loan_id, month_number,
    CASE WHEN paid_date IS NULL THEN 'Missed' WHEN paid_date > due_date THEN 'Late'
         WHEN paid_date <= due_date THEN 'On-Time' END AS payment_status,
    CASE payment_status WHEN 'Late' THEN (paid_date - due_date)::INT WHEN 'On-Time' THEN 0 END
        AS days_late
FROM payment_events
