WITH durations AS (
    SELECT loan_id, loan_category, loan_status, max(month_number) AS month_number
    FROM loans JOIN emi_payments USING (loan_id)
    GROUP BY ALL
),
exits AS (
    SELECT loan_category, month_number,
           (sum(count(*)) OVER (PARTITION BY loan_category ORDER BY month_number DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (loan_status = 'Defaulted') AS defaults, count(*) - defaults AS censored
    FROM durations
    GROUP BY 1, 2
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY loan_category ORDER BY month_number)
       AS survival
FROM exits
