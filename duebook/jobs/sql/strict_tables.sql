-- The rows of the book that the strict schema accepts.
WITH fit_customers AS (FROM customers WHERE length(employment_type) <= 50 AND length(city) <= 50),
fit_loans AS (
    FROM loans SEMI JOIN fit_customers USING (customer_id)
    WHERE length(loan_category) <= 50 AND length(loan_status) <= 20
),
fit_payments AS (
    FROM emi_payments SEMI JOIN fit_loans USING (loan_id) WHERE length(payment_status) <= 20
)
