"""Column expressions for dates, numbers and text."""
