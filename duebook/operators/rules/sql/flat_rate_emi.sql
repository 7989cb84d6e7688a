WITH priced AS (
    SELECT booking_id,
           CASE WHEN tenure_months > 0 THEN tenure_months::HUGEINT END AS months,
           loan_amount * (120000 + (100 * interest_rate)::HUGEINT * months) AS repayable,
           sign(repayable) * ((abs(repayable) + 600 * months) // (1200 * months)) AS cents
    FROM loan_bookings
)
SELECT booking_id, (try_cast(cents AS DECIMAL(12, 0)) * 0.01)::DECIMAL(12, 2) AS emi_amount
FROM priced
