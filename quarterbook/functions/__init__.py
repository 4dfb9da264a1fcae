"""Column expressions for dates, text field parsing and arithmetic."""
