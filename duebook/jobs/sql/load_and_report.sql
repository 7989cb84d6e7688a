$loaded_tables
SELECT 'category_default_rank' AS report, loan_category AS item, total_loans,
       defaulted_loans AS defaults, default_rate_pct
FROM ($category_default_rank)
UNION ALL SELECT 'loan_to_income_buckets', * FROM ($loan_to_income_buckets)
UNION ALL SELECT 'early_warning', * FROM ($early_warning)
UNION ALL SELECT 'monthly_default_trend', #1, #2, #3, #4 FROM ($monthly_default_trend)
UNION ALL SELECT 'city_risk_rank', #1, #2, #3, #4 FROM ($city_risk_rank)
UNION ALL SELECT 'credit_band_defaults', #1, #2, #3, #4 FROM ($credit_band_defaults)
