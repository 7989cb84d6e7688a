WITH typed AS (
    SELECT DISTINCT *,
        CASE WHEN due_date GLOB '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]' AND due_date > '0001'
             THEN try_cast(due_date AS DATE) END AS due,
        CASE WHEN paid_date GLOB '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]' AND paid_date > '0001'
             THEN try_cast(paid_date AS DATE) END AS paid,
        try_cast(round(try_cast(emi_amount::VARCHAR AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2))
            AS amount
    FROM staged_payments
)
SELECT record_no, emi_id, loan_id, month_number, due AS due_date, amount AS emi_amount,
       payment_status, paid AS paid_date, days_late,
       (typed.due_date IS NOT NULL AND due IS NULL)::INT
           + (typed.paid_date IS NOT NULL AND paid IS NULL)::INT
           + (typed.emi_amount IS NOT NULL AND amount IS NULL)::INT AS bad_values
FROM typed
