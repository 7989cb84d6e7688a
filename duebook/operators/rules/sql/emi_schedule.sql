SELECT booking_id, month_number, disbursed_date + 30 * month_number AS due_date, emi_amount
FROM (
    SELECT *, unnest(generate_series(1, tenure_months))::INT AS month_number
    FROM loan_bookings JOIN ($flat_rate_emi) USING (booking_id)
    WHERE disbursed_date IS NOT NULL
)
