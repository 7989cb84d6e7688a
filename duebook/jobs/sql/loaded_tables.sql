-- The tables that a load of the extract gives, under the book's names.
WITH customers AS (FROM ($sound_customers) WHERE reason IS NULL),
loans AS (FROM ($sound_loans) SEMI JOIN customers USING (customer_id) WHERE reason IS NULL),
emi_payments AS (FROM ($sound_payments) SEMI JOIN loans USING (loan_id) WHERE reason IS NULL)
