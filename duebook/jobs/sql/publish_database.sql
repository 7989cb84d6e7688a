$strict_tables,
published AS (
    WITH customers AS (FROM fit_customers), loans AS (FROM fit_loans),
         emi_payments AS (FROM fit_payments)
    FROM ($control_totals)
)
SELECT table_name, published.row_count AS published_rows,
       offered.row_count - published.row_count AS refused_rows, amount_total
FROM published JOIN ($table_counts) AS offered USING (table_name)
