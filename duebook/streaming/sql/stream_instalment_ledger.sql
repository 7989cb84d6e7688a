SELECT loan_id, month_number, event_id, due_date, emi_amount, paid_date, payment_status, days_late
FROM payment_events JOIN ($classify_payments) USING (event_id, loan_id, month_number)
QUALIFY row_number() OVER (
    PARTITION BY loan_id, month_number ORDER BY event_time DESC, event_id DESC
) = 1
