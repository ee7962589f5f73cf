"""Column expressions: JSON field access, time, money and labels."""
