WITH losses AS ($loss_given_default),
dated AS (
    SELECT *, unnest([DATE '2025-06-01', DATE '2026-06-01']) AS day
    FROM loans LEFT JOIN loan_defaults USING (loan_id)
),
aged AS (
    SELECT *, ['Current', '1-30', '31-60', '61-90', '91+'][least(1 + (days + 29) // 30, 5)] AS age_bucket
    FROM ($loan_standing) WHERE disbursed_date <= day
),
history AS (
    SELECT age_bucket, (loan_status = 'Defaulted' AND default_date <= DATE '2026-06-01')::INT AS failed
    FROM aged
    WHERE day = DATE '2025-06-01' AND disbursed_date + 30 * tenure_months > day
      AND (loan_status <> 'Defaulted' OR default_date > day)
),
factors AS (
    SELECT loan_id, age_bucket, balance::DECIMAL(38, 2) AS balance,
           coalesce((SELECT avg(failed) FROM history WHERE history.age_bucket = aged.age_bucket),
                    (SELECT avg(failed) FROM history)) AS default_chance,
           coalesce(lgd_pct / 100, (SELECT 1 - sum(recovered_amount) / nullif(sum(default_balance), 0)
                                    FROM losses)) AS loss_share
    FROM aged LEFT JOIN losses USING (loan_category)
    WHERE day = DATE '2026-06-01' AND loan_status = 'Active'
)
SELECT *, balance * default_chance * loss_share AS provision FROM factors
