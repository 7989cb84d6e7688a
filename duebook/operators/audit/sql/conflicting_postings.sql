SELECT loan_id, month_number, count(*) AS postings,
       count(*) FILTER (payment_status = 'Missed') AS missed_postings,
       arg_max(payment_status, emi_id) = 'Missed' AS ends_missed
FROM emi_payments
GROUP BY ALL
HAVING missed_postings BETWEEN 1 AND postings - 1
