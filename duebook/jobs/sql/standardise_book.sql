WITH occurring AS (
    SELECT 'employment_type' AS column_name, employment_type AS value FROM customers
    UNION ALL SELECT 'city', city FROM customers
    UNION ALL SELECT 'loan_category', loan_category FROM loans
    UNION ALL SELECT 'loan_status', loan_status FROM loans
    UNION ALL SELECT 'payment_status', payment_status FROM emi_payments
),
allowed AS (
    SELECT 'city' AS column_name, city AS value FROM service_cities
    UNION ALL SELECT 'employment_type', unnest(['Salaried', 'Self-Employed', 'Business Owner'])
    UNION ALL SELECT 'loan_category', unnest(['Home', 'Auto', 'Personal', 'Education', 'Business'])
    UNION ALL SELECT 'loan_status', unnest(['Active', 'Closed', 'Defaulted'])
    UNION ALL SELECT 'payment_status', unnest(['On-Time', 'Late', 'Missed'])
),
matched AS (
    SELECT raw.column_name, raw.value AS raw_value, row_count, min(allowed.value) AS alike,
           CASE WHEN bool_or(raw.value = allowed.value) THEN 'valid'
                WHEN count(allowed.value) = 1 THEN 'repaired' ELSE 'unresolved' END AS outcome
    FROM (SELECT *, count(*) AS row_count FROM occurring GROUP BY ALL) AS raw
    LEFT JOIN allowed ON raw.column_name = allowed.column_name AND (raw.value = allowed.value
        OR nullif(regexp_replace(lower(nfc_normalize(raw.value)), '[^\pL\pM\pN]', '', 'g'), '')
         = regexp_replace(lower(nfc_normalize(allowed.value)), '[^\pL\pM\pN]', '', 'g'))
    GROUP BY 1, 2, 3
)
SELECT column_name, raw_value, if(outcome = 'repaired', alike, raw_value) AS stored_value,
       outcome, row_count
FROM matched
