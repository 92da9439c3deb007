"""Column expressions for parsing raw text, JSON and CSV values."""
