SELECT city, row_number() OVER (PARTITION BY city ORDER BY exposure DESC, customer_id)
           AS city_position,
       customer_id, active_loans, exposure,
       100 * exposure::DOUBLE / nullif(sum(exposure) OVER (PARTITION BY city), 0) AS share_pct
FROM (
    SELECT city, customer_id, count(*) AS active_loans, sum(loan_amount)::BIGINT AS exposure
    FROM loans JOIN customers USING (customer_id)
    WHERE loan_status = 'Active'
    GROUP BY ALL
)
QUALIFY city_position <= 10
