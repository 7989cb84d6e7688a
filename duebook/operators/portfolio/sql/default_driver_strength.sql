WITH described AS (
    SELECT loan_status, loan_category, employment_type, city,
           if(age < 28, 'yes', 'no') AS young,
           if(tenure_months >= 60, 'yes', 'no') AS long_tenure,
           if(credit_score < 600, 'yes', 'no') AS low_score,
           if(loan_amount > greatest(60 * monthly_income::HUGEINT, 5), 'yes', 'no') AS high_ratio
    FROM loans JOIN customers USING (customer_id)
),
counts AS (
    SELECT name AS factor, value AS factor_value, count(*) AS total_loans,
           count(*) FILTER (loan_status = 'Defaulted') AS defaults
    FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (loan_status)))
    GROUP BY ALL
),
shares AS (
    SELECT *, (defaults + 0.5) / sum(defaults + 0.5) OVER whole AS x,
           (total_loans - defaults + 0.5) / sum(total_loans - defaults + 0.5) OVER whole AS y
    FROM counts
    WINDOW whole AS (PARTITION BY factor)
)
SELECT * EXCLUDE (x, y), ln(x / y) AS weight_of_evidence,
       sum((x - y) * ln(x / y)) OVER (PARTITION BY factor) AS information_value
FROM shares
