SELECT DISTINCT record_no, customer_id,
       if(income < 15000, 15000, income) AS monthly_income,
       if(score < 300, 300, if(score > 900, 900, score))::INT AS credit_score
FROM (
    SELECT record_no, customer_id, try_cast(trunc(monthly_income) AS BIGINT) AS income,
           try_cast(trunc(credit_score) AS BIGINT) AS score
    FROM staged_customers
)
