WITH ledgers AS (
    SELECT loan_id, loan_status,
           greatest(1, least(tenure_months, (DATE '2026-06-01' - disbursed_date) // 30)) AS elapsed,
           coalesce(list(month_number) FILTER (emi_id IS NOT NULL), []) AS months
    FROM loans LEFT JOIN emi_payments USING (loan_id)
    GROUP BY ALL
),
expected AS (
    SELECT loan_id, months,
           coalesce(CASE WHEN loan_status = 'Defaulted'
                         THEN list_max([m FOR m IN months IF m BETWEEN 1 AND elapsed]) END,
                    elapsed)::INT AS expected_months
    FROM ledgers
),
compared AS (
    SELECT *, len([m FOR m IN months IF m BETWEEN 1 AND expected_months]) AS in_range,
           [m FOR m IN generate_series(1, expected_months) IF m NOT IN months] AS absent
    FROM expected
)
SELECT loan_id, expected_months, len(absent) AS missing_months,
       absent[1]::INT AS first_missing_month,
       in_range - (expected_months - missing_months) AS repeated_rows,
       len(months) - in_range AS unexpected_rows
FROM compared
WHERE missing_months + repeated_rows + unexpected_rows > 0
