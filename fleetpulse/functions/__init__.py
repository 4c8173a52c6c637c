"""Column expressions shared by the operators: rounding, exact means, dates."""
