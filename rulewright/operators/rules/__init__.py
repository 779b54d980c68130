"""Data quality rules: parameter fitting, data validation and SQL generation."""
