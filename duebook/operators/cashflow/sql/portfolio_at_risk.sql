WITH dated AS (
    SELECT *, DATE '2026-06-01' AS day FROM loans WHERE loan_status = 'Active' AND disbursed_date <= day
)
SELECT loan_category, count(*) AS active_loans, sum(balance) AS outstanding_principal,
       100 * sum(if(days > 30, balance, 0)) / nullif(outstanding_principal, 0) AS par_30_pct,
       100 * sum(if(days > 60, balance, 0)) / nullif(outstanding_principal, 0) AS par_60_pct,
       100 * sum(if(days > 90, balance, 0)) / nullif(outstanding_principal, 0) AS par_90_pct
FROM ($loan_standing)
GROUP BY loan_category
