"""Column expressions: side, outcome, percentages, labels and vectors."""
