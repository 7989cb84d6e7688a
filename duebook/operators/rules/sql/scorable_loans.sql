-- The loans that the scorecard covers, with their borrower, the scorecard's weights that apply to
-- them and their exact score in thousandths.
SELECT *,
       (1000 * least(0.85, greatest(0.01, (0.06 + for_ratio + for_score) * factor + for_rest)))::INT
           AS permille
FROM (
    SELECT *,
        loan_status = 'Defaulted' AS defaulted,
        greatest(12 * monthly_income::HUGEINT, 1) AS annual,
        CASE WHEN loan_amount > 8 * annual THEN 0.18 WHEN loan_amount > 5 * annual THEN 0.10
             WHEN loan_amount > 3 * annual THEN 0.05 ELSE 0 END AS for_ratio,
        CASE WHEN credit_score < 600 THEN 0.15 WHEN credit_score < 700 THEN 0.06
             WHEN credit_score > 800 THEN -0.05 ELSE 0 END AS for_score,
        CASE loan_category WHEN 'Home' THEN 0.5 WHEN 'Auto' THEN 0.9 WHEN 'Personal' THEN 1.3
             WHEN 'Education' THEN 0.6 WHEN 'Business' THEN 1.1 END AS factor,
        if(tenure_months >= 60, 0.03, 0) + if(age < 28, 0.04, 0)
            + if(employment_type = 'Business Owner', 0.03, 0)
            + if(employment_type = 'Salaried', -0.02, 0) AS for_rest
    FROM loans JOIN customers USING (customer_id)
)
WHERE factor IS NOT NULL
