WITH versions AS (
    SELECT loan_id, record_no, loan_category, loan_status FROM staged_loans
    WHERE loan_id IS NOT NULL AND loan_category IS NOT NULL AND loan_status IS NOT NULL
    UNION ALL SELECT loan_id, NULL, loan_category, loan_status FROM loans
),
standing AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY record_no DESC NULLS LAST) = 1
)
SELECT loan_category, count(*) AS total_loans,
       count(*) FILTER (loan_status = 'Defaulted') AS defaults,
       ((20000 * defaults + total_loans) // (2 * total_loans)) / 100 AS default_rate_pct
FROM standing
GROUP BY loan_category
