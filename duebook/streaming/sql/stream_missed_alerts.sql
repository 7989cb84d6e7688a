SELECT loan_id, max(unpaid) AS worst_6mo_missed_count, min(month_number) AS first_alert_month
FROM (
    SELECT loan_id, month_number, count(*) FILTER (paid_date IS NULL)
               OVER (PARTITION BY loan_id ORDER BY month_number ROWS 5 PRECEDING) AS unpaid
    FROM ($stream_instalment_ledger)
)
WHERE unpaid >= 2
GROUP BY loan_id
