WITH products (loan_category, least_amount, greatest_amount, tenures) AS (
    VALUES ('Home', 1500000, 6000000, [120, 180, 240]),
           ('Auto', 300000, 1200000, [36, 48, 60]),
           ('Personal', 50000, 800000, [12, 24, 36]),
           ('Education', 100000, 2000000, [36, 60, 84]),
           ('Business', 200000, 3000000, [24, 36, 60])
),
of_customers AS (
    SELECT
        count(*) FILTER (age NOT BETWEEN 22 AND 60) AS age,
        count(*) FILTER (monthly_income < 15000) AS monthly_income,
        count(*) FILTER (credit_score NOT BETWEEN 300 AND 900) AS credit_score,
        count(*) FILTER (employment_type NOT IN ('Salaried', 'Self-Employed', 'Business Owner'))
            AS employment_type,
        count(*) FILTER (sales_zone IS NULL) AS city
    FROM customers LEFT JOIN service_cities USING (city)
),
of_loans AS (
    SELECT
        count(*) FILTER (interest_rate NOT BETWEEN 7.50 AND 18.50) AS interest_rate,
        count(*) FILTER (year(disbursed_date) NOT BETWEEN 2021 AND 2024) AS disbursed_date,
        count(*) FILTER (loan_status NOT IN ('Active', 'Closed', 'Defaulted')) AS loan_status,
        count(*) FILTER (tenure_months > 0 AND abs(
            (100 * emi_amount)::HUGEINT * 1200 * tenure_months
            - loan_amount * (120000 + (100 * interest_rate)::HUGEINT * tenure_months)
        ) > 1200 * tenure_months::BIGINT) AS emi_amount,
        count(*) FILTER (tenures IS NULL) AS loan_category,
        count(*) FILTER (loan_amount NOT BETWEEN least_amount AND greatest_amount) AS loan_amount,
        count(*) FILTER (NOT list_contains(tenures, tenure_months)) AS tenure_months
    FROM loans LEFT JOIN products USING (loan_category)
)
SELECT 'customers' AS table_name, name AS rule, value AS violations
FROM (UNPIVOT of_customers ON COLUMNS(*))
UNION ALL SELECT 'loans', * FROM (UNPIVOT of_loans ON COLUMNS(*))
