SELECT loan_category, employment_type, city, year(disbursed_date)::INT AS disbursed_year,
       count(*) AS total_loans, count(*) FILTER (loan_status = 'Defaulted') AS defaults,
       count(DISTINCT customer_id) AS borrowers,
       ((20000 * defaults + total_loans) // (2 * total_loans)) / 100 AS default_rate_pct
FROM loans JOIN customers USING (customer_id)
GROUP BY CUBE (loan_category, employment_type, city, disbursed_year)
HAVING total_loans > 0
