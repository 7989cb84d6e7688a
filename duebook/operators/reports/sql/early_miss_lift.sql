WITH flagged AS (
    SELECT loan_status = 'Defaulted' AS defaulted,
           loan_id IN (SELECT loan_id FROM emi_payments
                       WHERE payment_status = 'Missed' AND month_number <= 3) AS early
    FROM loans
),
counts AS (
    SELECT nullif(count(*), 0) AS total, count(*) FILTER (defaulted) AS bad,
           nullif(count(*) FILTER (early), 0) AS early_total,
           count(*) FILTER (early AND defaulted) AS early_bad
    FROM flagged
)
SELECT
    ((20000 * early_bad + early_total) // (2 * early_total)) / 100 AS early_miss_rate_pct,
    ((20000 * bad + total) // (2 * total)) / 100 AS portfolio_rate_pct,
    ((200 * early_bad * total + early_total * bad) // nullif(2 * early_total * bad, 0)) / 100
        AS lift
FROM counts
