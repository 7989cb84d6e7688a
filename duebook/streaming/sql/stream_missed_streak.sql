SELECT *, least(1, 0.03 + 0.08 * current_streak)::DOUBLE AS next_miss_probability
FROM (
    SELECT loan_id, max(month_number) AS last_month,
           list_reduce(list(if(paid_date IS NULL, 1, -1) ORDER BY month_number),
                       lambda streak, step: greatest(streak + step, 0), 0)::BIGINT AS current_streak
    FROM ($stream_instalment_ledger)
    GROUP BY loan_id
)
