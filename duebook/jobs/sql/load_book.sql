$loaded_tables
FROM ($portfolio_summary)
