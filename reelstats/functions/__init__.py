"""Column expressions shared by the operators: genre tokens, rating rules, dates and text."""
