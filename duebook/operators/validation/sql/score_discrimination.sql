WITH scored AS ($scorable_loans),
risks AS (
    SELECT 'scorecard' AS score_name, permille AS risk, defaulted FROM scored
    UNION ALL SELECT 'credit_score', -credit_score::BIGINT, defaulted FROM scored
),
ranked AS (
    SELECT *, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
           count(*) FILTER (defaulted) OVER up_to
               / nullif(count(*) FILTER (defaulted) OVER whole, 0)
           - count(*) FILTER (NOT defaulted) OVER up_to
               / nullif(count(*) FILTER (NOT defaulted) OVER whole, 0) AS gap
    FROM risks
    WINDOW whole AS (PARTITION BY score_name), up_to AS (PARTITION BY score_name ORDER BY risk)
)
SELECT score_name, count(*) FILTER (defaulted) AS defaults,
       count(*) FILTER (NOT defaulted) AS non_defaults,
       (sum(mid_rank) FILTER (defaulted) - defaults * (defaults + 1) / 2)
           / nullif(defaults * non_defaults, 0) AS auc,
       max(abs(gap)) AS ks
FROM (VALUES ('scorecard'), ('credit_score')) AS scores (score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
