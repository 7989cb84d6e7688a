SELECT loan_category, strftime(due_date, '%Y-%m') AS due_month, count(*) AS instalments,
       count(DISTINCT loan_id) AS paying_loans, sum(emi_amount) AS due_amount
FROM (
    SELECT *, disbursed_date + 30 * unnest(generate_series(1, tenure_months))::INT AS due_date
    FROM loans
    WHERE loan_status = 'Active'
)
WHERE due_date > DATE '2026-06-01'
GROUP BY ALL
