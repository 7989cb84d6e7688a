WITH dated AS (
    SELECT *, last_day(unnest(generate_series(
               date_trunc('month', disbursed_date), DATE '2026-05-01', INTERVAL 1 MONTH))) AS day
    FROM loans LEFT JOIN loan_defaults USING (loan_id)
),
snapshots AS (
    SELECT *, loan_status = 'Defaulted' AND coalesce(default_date <= day, false) AS gone,
           lag(balance) OVER in_order AS before
    FROM ($loan_standing)
    WINDOW in_order AS (PARTITION BY loan_id ORDER BY day)
    QUALIFY NOT lag(gone OR balance = 0, 1, false) OVER in_order
)
SELECT loan_category, strftime(day, '%Y-%m') AS calendar_month, count(*) AS total_loans,
       sum(if(before IS NULL, loan_amount, 0))::DECIMAL(38, 2) AS disbursed,
       sum(coalesce(before, loan_amount) - balance) AS repaid,
       sum(if(gone, balance, 0)) AS written_off, sum(if(gone, 0, balance)) AS closing_balance,
       sum(if(NOT gone AND days > 90, balance, 0)) AS over90_balance
FROM snapshots
GROUP BY ALL
