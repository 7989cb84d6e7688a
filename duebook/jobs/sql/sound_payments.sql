-- Each distinct staged payment in the book's types, with any reason to refuse it but its parent.
WITH incomplete AS (
    SELECT record_no FROM staged_payments
    WHERE emi_id IS NULL OR loan_id IS NULL OR month_number IS NULL OR due_date IS NULL
          OR emi_amount IS NULL OR payment_status IS NULL
),
vetted AS (
    SELECT * EXCLUDE (bad_values),
           CASE WHEN record_no IN (FROM incomplete) THEN 'missing_value'
                WHEN bad_values > 0 THEN 'bad_value' END AS fault
    FROM ($typed_scan)
)
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE WHEN record_no < max(record_no) OVER (PARTITION BY emi_id, fault)
                            THEN 'superseded' END) AS reason
FROM vetted
