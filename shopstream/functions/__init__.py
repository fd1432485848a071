"""Column expressions shared by the operators: JSON, business time, keywords and ratios."""
