WITH rules AS (
    SELECT range::INT AS horizon_months, unnest([1, 2, 3]) AS min_missed FROM range(1, 13)
),
flagged AS (
    SELECT horizon_months, min_missed, loan_id, loan_status
    FROM emi_payments JOIN loans USING (loan_id) JOIN rules ON month_number <= horizon_months
    WHERE payment_status = 'Missed'
    GROUP BY 1, 2, 3, 4
    HAVING count(DISTINCT month_number) >= min_missed
)
SELECT horizon_months, min_missed, count(loan_id) AS flagged_loans,
       count(*) FILTER (loan_status = 'Defaulted') AS flagged_defaults,
       100 * flagged_defaults / nullif(flagged_loans, 0) AS precision_pct,
       100 * flagged_defaults
           / (SELECT nullif(count(*), 0) FROM loans WHERE loan_status = 'Defaulted') AS recall_pct
FROM rules LEFT JOIN flagged USING (horizon_months, min_missed)
GROUP BY 1, 2
