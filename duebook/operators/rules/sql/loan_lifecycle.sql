WITH aged AS (
    SELECT booking_id,
        greatest(1, least(tenure_months, (DATE '2026-06-01' - disbursed_date) // 30))::INT
            AS months_elapsed,
        CASE WHEN default_flag AND months_elapsed >= 3 THEN 'Defaulted'
             WHEN months_elapsed = tenure_months THEN 'Closed' ELSE 'Active' END AS loan_status,
        if(loan_status = 'Defaulted', greatest(3, least(default_month, months_elapsed)),
           months_elapsed) AS instalments_due
    FROM loan_bookings
    WHERE disbursed_date IS NOT NULL AND tenure_months > 0
)
SELECT booking_id, months_elapsed, loan_status, instalments_due
FROM loan_bookings LEFT JOIN aged USING (booking_id)
