-- Each distinct staged customer in the book's types, with the reason to refuse it, if any.
WITH typed AS (
    SELECT DISTINCT record_no, customer_id, age,
        try_cast(trunc(monthly_income) AS BIGINT) AS income, employment_type, city,
        try_cast(trunc(credit_score) AS INT) AS score,
        CASE WHEN customer_id IS NULL OR age IS NULL OR monthly_income IS NULL
                  OR employment_type IS NULL OR city IS NULL OR credit_score IS NULL
                 THEN 'missing_value'
             WHEN income IS NULL OR score IS NULL THEN 'bad_value' END AS fault
    FROM staged_customers
)
SELECT * EXCLUDE (fault) RENAME (income AS monthly_income, score AS credit_score),
       coalesce(fault, CASE WHEN record_no < max(record_no) OVER (PARTITION BY customer_id, fault)
                            THEN 'superseded' END) AS reason
FROM typed
