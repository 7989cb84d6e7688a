WITH RECURSIVE regular AS (
    SELECT loan_category, loan_status, payment_status AS status,
           lead(payment_status) OVER (PARTITION BY loan_id ORDER BY month_number, emi_id)
               AS following
    FROM emi_payments JOIN loans USING (loan_id)
    WHERE payment_status IN ('On-Time', 'Late', 'Missed')
),
standing AS (FROM regular WHERE following IS NULL AND loan_status = 'Active'),
states AS (
    SELECT DISTINCT loan_category, unnest(['On-Time', 'Late', 'Missed']) AS status FROM standing
),
chances AS (
    SELECT loan_category, status, target,
           coalesce(count(*) FILTER (following = target) / nullif(count(following), 0),
                    (status = target)::INT) AS chance
    FROM (SELECT *, unnest(['On-Time', 'Late', 'Missed']) AS target FROM states)
    LEFT JOIN regular USING (loan_category, status)
    GROUP BY 1, 2, 3
),
forecast (loan_category, months_ahead, status, expected_loans) AS (
    SELECT loan_category, 0, status, count(loan_status)::DOUBLE
    FROM states LEFT JOIN standing USING (loan_category, status)
    GROUP BY 1, 3
    UNION ALL
    SELECT loan_category, months_ahead + 1, target, sum(expected_loans * chance)
    FROM forecast JOIN chances USING (loan_category, status)
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
)
SELECT loan_category, months_ahead, status AS payment_status, expected_loans FROM forecast
