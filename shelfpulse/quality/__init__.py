"""Data quality checks and repairs for the sales table and its master data."""
