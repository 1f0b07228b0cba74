"""Column expressions: text, time, JSON and pattern matching."""
