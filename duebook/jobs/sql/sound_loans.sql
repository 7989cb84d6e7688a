-- Each distinct staged loan in the book's types, with any reason to refuse it but a missing parent.
WITH typed AS (
    SELECT DISTINCT record_no, loan_id, customer_id, loan_category, loan_amount,
        try_cast(round(try_cast(interest_rate::VARCHAR AS DECIMAL(38, 24)), 2) AS DECIMAL(5, 2))
            AS rate,
        tenure_months,
        CASE WHEN disbursed_date GLOB '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]'
                  AND disbursed_date > '0001'
             THEN try_cast(disbursed_date AS DATE) END AS disbursed,
        try_cast(round(try_cast(emi_amount::VARCHAR AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2))
            AS emi,
        loan_status,
        CASE WHEN loan_id IS NULL OR customer_id IS NULL OR loan_category IS NULL
                  OR loan_amount IS NULL OR interest_rate IS NULL OR tenure_months IS NULL
                  OR disbursed_date IS NULL OR emi_amount IS NULL OR loan_status IS NULL
                 THEN 'missing_value'
             WHEN rate IS NULL OR disbursed IS NULL OR emi IS NULL THEN 'bad_value' END AS fault
    FROM staged_loans
)
SELECT * EXCLUDE (fault)
         RENAME (rate AS interest_rate, disbursed AS disbursed_date, emi AS emi_amount),
       coalesce(fault, CASE WHEN record_no < max(record_no) OVER (PARTITION BY loan_id, fault)
                            THEN 'superseded' END) AS reason
FROM typed
