SELECT loan_id, permille / 1000 AS default_probability
FROM loans LEFT JOIN ($scorable_loans) USING (loan_id)
