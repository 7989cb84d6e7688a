SELECT loan_category, loan_status = 'Defaulted' AS defaulted, count(*) AS total_emis,
       if(max(streak_before) > 0, regr_intercept(missed, streak_before), avg(missed)) AS base_rate,
       if(max(streak_before) > 0, regr_slope(missed, streak_before), NULL) AS streak_effect
FROM ($missed_streak)
JOIN (SELECT emi_id, (payment_status = 'Missed')::INT AS missed FROM emi_payments) USING (emi_id)
JOIN loans USING (loan_id)
GROUP BY ALL
