SELECT loan_category, count(*) AS active_loans, sum(remaining) AS exposure,
       sum(remaining::DOUBLE * permille / 1000) AS expected_exposure
FROM (
    SELECT *, greatest(1, (DATE '2026-06-01' - disbursed_date) // 30) AS elapsed,
           emi_amount * greatest(tenure_months - elapsed, 0) AS remaining
    FROM ($scorable_loans)
    WHERE loan_status = 'Active'
)
GROUP BY ALL
