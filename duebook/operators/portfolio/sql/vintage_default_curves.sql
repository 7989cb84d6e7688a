WITH outcomes AS (
    SELECT loan_id, disbursed_date, loan_status, coalesce(max(month_number), 0) AS last_month
    FROM loans LEFT JOIN emi_payments USING (loan_id)
    GROUP BY ALL
),
observed AS (
    SELECT *, unnest(generate_series(1, (DATE '2026-06-01' - last_day(disbursed_date)) // 30))::INT
           AS months_on_book
    FROM outcomes
)
SELECT strftime(disbursed_date, '%Y-%m') AS disbursed_month, months_on_book,
       count(*) AS cohort_loans,
       count(*) FILTER (loan_status = 'Defaulted' AND last_month <= months_on_book)
           AS cumulative_defaults,
       ((20000 * cumulative_defaults + cohort_loans) // (2 * cohort_loans)) / 100
           AS default_rate_pct
FROM observed
GROUP BY 1, 2
