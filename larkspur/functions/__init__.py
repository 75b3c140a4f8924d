"""Column expressions: exact money, UTC calendar parts, text normalisation."""
