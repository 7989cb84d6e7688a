SELECT 'category_default_rank' AS report, count(*) AS row_count FROM ($category_default_rank)
UNION ALL SELECT 'rolling_missed_emis', count(*) FROM ($rolling_missed_emis)
UNION ALL SELECT 'loan_to_income_buckets', count(*) FROM ($loan_to_income_buckets)
UNION ALL SELECT 'early_warning', count(*) FROM ($early_warning)
UNION ALL SELECT 'customer_risk_scores', count(*) FROM ($customer_risk_scores)
UNION ALL SELECT 'monthly_default_trend', count(*) FROM ($monthly_default_trend)
UNION ALL SELECT 'city_risk_rank', count(*) FROM ($city_risk_rank)
UNION ALL SELECT 'defaulter_other_loans', count(*) FROM ($defaulter_other_loans)
UNION ALL SELECT 'employment_lateness', count(*) FROM ($employment_lateness)
UNION ALL SELECT 'credit_band_defaults', count(*) FROM ($credit_band_defaults)
