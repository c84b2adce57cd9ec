"""Column expressions: text building, dates, exact column references."""
