"""Table-level lending rules for pricing, scheduling, scoring and ID assignment."""
