"""Column expressions: lenient numbers, till stamps and till-log fields."""
