"""Column expressions: rates, truncation, verdicts and text normalization."""
