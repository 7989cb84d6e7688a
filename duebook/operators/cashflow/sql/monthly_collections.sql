WITH flows AS (
    SELECT loan_id, due_date AS day, emi_amount AS due, 0 AS paid FROM emi_payments
    UNION ALL
    SELECT loan_id, paid_date, 0, emi_amount FROM emi_payments WHERE paid_date IS NOT NULL
)
SELECT loan_category, strftime(day, '%Y-%m') AS calendar_month, sum(due) AS due_amount,
       sum(paid) AS collected_amount,
       100 * collected_amount / nullif(due_amount, 0) AS collection_pct,
       sum(sum(due - paid)) OVER (PARTITION BY loan_category ORDER BY min(day))
           AS uncollected_balance
FROM flows JOIN loans USING (loan_id)
GROUP BY 1, 2
