SELECT emi_id, loan_id, if(chance > 1, 1, chance) AS miss_probability
FROM (
    SELECT emi_id, loan_id,
           if(loan_status = 'Defaulted', default_probability / 2, 0.03) + 0.08 * streak_before
               AS chance
    FROM ($missed_streak) JOIN loans USING (loan_id) JOIN ($default_probability) USING (loan_id)
)
