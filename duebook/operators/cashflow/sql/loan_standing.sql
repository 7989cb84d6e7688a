-- The balance and days in arrears of each row of "dated", which is a loan with a day.
WITH months AS (
    SELECT loan_id, day, unnest(generate_series(1, tenure_months))::INT AS month_number FROM dated
),
unpaid AS (
    SELECT loan_id, day, count(*) AS open_months, min(month_number) AS oldest
    FROM months LEFT JOIN (
        SELECT loan_id, month_number, min(paid_date) AS paid FROM emi_payments GROUP BY ALL
    ) USING (loan_id, month_number)
    WHERE coalesce(paid > day, true)
    GROUP BY ALL
)
SELECT dated.*, greatest(0, day - disbursed_date - 30 * oldest) AS days,
       ((loan_amount::HUGEINT * coalesce(open_months, 0) * 200 + tenure_months)
           // (2 * tenure_months))::DECIMAL(30, 0) * 0.01 AS balance
FROM dated LEFT JOIN unpaid USING (loan_id, day)
WHERE loan_amount > 0 AND tenure_months > 0
