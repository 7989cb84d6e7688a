WITH ledger AS (FROM emi_payments),
earlier AS (
    WITH emi_payments AS (FROM ledger WHERE due_date <= DATE '2025-06-01')
    FROM ($customer_risk_scores_all)
),
later AS (
    WITH emi_payments AS (FROM ledger WHERE due_date <= DATE '2026-06-01')
    FROM ($customer_risk_scores_all)
),
moves AS (
    SELECT coalesce(earlier.risk_quartile, 0) AS from_quartile, later.risk_quartile AS to_quartile,
           count(*) AS borrowers
    FROM later LEFT JOIN earlier USING (customer_id)
    GROUP BY ALL
)
SELECT *, 100 * borrowers / sum(borrowers) OVER (PARTITION BY from_quartile) AS share_pct
FROM moves
