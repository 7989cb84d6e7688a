WITH counts AS (
    SELECT
        count(*) FILTER (payment_status NOT IN ('On-Time', 'Late', 'Missed')) AS unknown_status,
        count(*) FILTER (payment_status = 'Missed'
            AND NOT (paid_date IS NULL AND days_late IS NULL)) AS missed_but_paid,
        count(*) FILTER (payment_status IN ('On-Time', 'Late')
            AND (paid_date IS NULL OR days_late IS NULL)) AS paid_incomplete,
        count(*) FILTER (CASE payment_status WHEN 'On-Time' THEN days_late <> 0
            WHEN 'Late' THEN days_late NOT BETWEEN 1 AND 20 END) AS days_late,
        count(*) FILTER (paid_date - due_date <> days_late) AS paid_date,
        count(*) FILTER (loan_status IS NULL) AS unknown_loan,
        count(*) FILTER (loan_status IS NOT NULL
            AND (month_number < 1 OR month_number > tenure_months)) AS month_number,
        count(*) FILTER (due_date - disbursed_date <> 30 * month_number::BIGINT) AS due_date,
        count(*) FILTER (emi_payments.emi_amount <> loans.emi_amount) AS emi_amount
    FROM emi_payments LEFT JOIN loans USING (loan_id)
)
SELECT name AS rule, value AS violations FROM (UNPIVOT counts ON COLUMNS(*))
