WITH pooled AS (
    SELECT customer_id, credit_score, monthly_income, count(DISTINCT loan_id) AS num_loans,
           count(*)::HUGEINT AS emis, count(*) FILTER (payment_status = 'Missed') AS missed
    FROM emi_payments JOIN loans USING (loan_id) JOIN customers USING (customer_id)
    GROUP BY ALL
),
scored AS (
    SELECT *, 50 * emis * (900 - credit_score::BIGINT) + 30000 * missed AS hundredths,
           (sign(hundredths) * ((2 * abs(hundredths) + emis) // (2 * emis))) / 100 AS score
    FROM pooled
)
SELECT customer_id, credit_score, monthly_income, num_loans,
       ((20000 * missed + emis) // (2 * emis)) / 100 AS missed_emi_pct,
       score AS composite_risk_score,
       ntile(4) OVER (ORDER BY score DESC, customer_id) AS risk_quartile
FROM scored
