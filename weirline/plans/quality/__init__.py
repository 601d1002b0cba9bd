"""Cross-domain data quality checks."""
