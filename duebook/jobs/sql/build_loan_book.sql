SELECT booking_id, row_number() OVER in_order AS loan_id, emi_amount, loan_status, instalments_due,
       (sum(instalments_due) OVER in_order - instalments_due + 1)::BIGINT AS first_emi_id
FROM loan_bookings
JOIN customers USING (customer_id)
JOIN ($flat_rate_emi) USING (booking_id)
JOIN ($loan_lifecycle) USING (booking_id)
WHERE loan_category IS NOT NULL AND emi_amount IS NOT NULL AND loan_status IS NOT NULL
WINDOW in_order AS (ORDER BY customer_id, booking_id)
