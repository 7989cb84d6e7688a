SELECT 'table' AS section, table_name AS item, row_count, NULL::BIGINT AS defaults
FROM ($table_counts)
UNION ALL SELECT 'status', *, NULL FROM ($loan_status_counts)
UNION ALL SELECT 'category', * FROM ($category_default_counts)
