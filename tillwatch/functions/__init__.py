"""Column expressions: dates, safe arithmetic, risk grades, metrics and CSV fields."""
