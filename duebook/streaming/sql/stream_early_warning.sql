SELECT loan_id, customer_id, loan_category, loan_amount
FROM loans
SEMI JOIN (FROM emi_payments WHERE payment_status = 'Missed' AND month_number <= 3) USING (loan_id)
WHERE loan_status = 'Active'
