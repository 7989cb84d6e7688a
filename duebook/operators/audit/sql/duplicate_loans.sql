SELECT loan_id, min(loan_id) OVER agreement AS original_loan_id,
       count(*) OVER agreement AS times_booked, customer_id, loan_amount
FROM loans
WINDOW agreement AS (
    PARTITION BY customer_id, loan_category, loan_amount, interest_rate, tenure_months,
                 disbursed_date
)
QUALIFY loan_id <> original_loan_id
