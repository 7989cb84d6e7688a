WITH standing AS (
    SELECT *, CASE WHEN paid_date IS NULL THEN 'Missed' WHEN paid_date > due_date THEN 'Late'
                   ELSE 'On-Time' END AS payment_status
    FROM payment_events
    WHERE month_number IS NOT NULL AND due_date IS NOT NULL AND emi_amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, month_number ORDER BY event_time DESC, event_id DESC) = 1
),
replaced AS (
    SELECT max(emi_id) AS emi_id FROM emi_payments SEMI JOIN standing USING (loan_id, month_number)
    GROUP BY loan_id, month_number
),
ledger AS (FROM emi_payments ANTI JOIN replaced USING (emi_id) UNION ALL BY NAME FROM standing)
SELECT loan_id,
       if(loan_status = 'Active' AND disbursed_date + 30 * tenure_months <= DATE '2026-12-31',
          'Closed', loan_status) AS loan_status,
       count(payment_status) AS total_emis,
       count(*) FILTER (payment_status = 'Missed') AS missed_count,
       count(*) FILTER (payment_status = 'Late') AS late_count,
       sum(if(paid_date IS NULL, 0, ledger.emi_amount)) AS paid_amount
FROM loans LEFT JOIN ledger USING (loan_id)
GROUP BY ALL
