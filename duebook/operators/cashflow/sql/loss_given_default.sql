WITH dated AS (
    SELECT *, default_date AS day FROM loans LEFT JOIN loan_defaults USING (loan_id)
    WHERE loan_status = 'Defaulted'
),
receipts AS (
    SELECT loan_id, sum(amount) AS received
    FROM (SELECT DISTINCT * FROM recoveries) JOIN loan_defaults USING (loan_id)
    WHERE recovered_date >= default_date GROUP BY loan_id
)
SELECT loan_category, count(day) AS defaults, count(*) - count(day) AS undated_defaults,
       sum(if(day IS NULL, 0, balance)) AS default_balance,
       sum(least(greatest(received, 0), balance)) AS recovered_amount,
       100 * (default_balance - recovered_amount) / nullif(default_balance, 0) AS lgd_pct
FROM ($loan_standing) LEFT JOIN receipts USING (loan_id)
GROUP BY loan_category
