SELECT loan_id,
       CASE WHEN tenure_months > 0
            THEN greatest(1, least(tenure_months, (DATE '2026-06-01' - disbursed_date) // 30))::INT
       END AS months_elapsed
FROM loans
