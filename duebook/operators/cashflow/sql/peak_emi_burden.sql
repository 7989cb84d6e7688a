WITH running AS (FROM loans WHERE tenure_months > 0 AND emi_amount > 0),
start_days AS (SELECT DISTINCT customer_id, disbursed_date AS day FROM running)
SELECT customer_id, sum(emi_amount) AS peak_emi, day AS peak_date, count(*) AS running_loans,
       CASE WHEN monthly_income > 0 THEN peak_emi::DOUBLE / monthly_income END AS income_share
FROM start_days JOIN running USING (customer_id) JOIN customers USING (customer_id)
WHERE day - disbursed_date BETWEEN 0 AND 30 * tenure_months::BIGINT - 1
GROUP BY customer_id, day, monthly_income
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY peak_emi DESC, day) = 1
