SELECT defaulted_category, other_loan_category AS other_category, count(*) AS loan_pairs,
       count(DISTINCT customer_id) AS borrowers,
       count(*) FILTER (other_loan_status = 'Defaulted') AS also_defaulted,
       100 * also_defaulted / loan_pairs AS repeat_rate_pct,
       any_value(100 * defaults / total_loans) AS base_rate_pct
FROM ($defaulter_other_loans)
JOIN ($category_default_counts) ON loan_category = other_loan_category
GROUP BY 1, 2
