SELECT loan_category, count(*) AS total_loans,
       count(*) FILTER (loan_status = 'Defaulted') AS defaults
FROM loans
GROUP BY ALL
