"""Column expressions: grading rules, CSV field parsing, rounding, text folding."""
