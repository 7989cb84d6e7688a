SELECT loan_status, count(*) AS total_loans FROM loans GROUP BY ALL
