"""Data quality checks for validating an order source before loading."""
