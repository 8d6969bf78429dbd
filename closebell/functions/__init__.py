"""Column expressions for exact arithmetic, text parsing and formatting, and dates."""
