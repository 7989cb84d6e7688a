"""Data quality checks: schema validation for raw extracts and business rules for the loan book."""
