WITH scored AS ($scorable_loans),
totals AS (SELECT count(*) AS loans, nullif(count(*) FILTER (defaulted), 0) AS defaults FROM scored)
SELECT highest / 1000 AS cutoff, count(*) AS approved_loans,
       count(*) FILTER (defaulted) AS approved_defaults,
       100 * approved_loans / (SELECT loans FROM totals) AS approval_pct,
       100 * approved_defaults / approved_loans AS default_rate_pct,
       100 - 100 * approved_defaults / (SELECT defaults FROM totals) AS defaults_avoided_pct
FROM (SELECT DISTINCT permille AS highest FROM scored) JOIN scored ON permille <= highest
GROUP BY highest
