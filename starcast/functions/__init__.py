"""Column expressions for line parsing, catalogue text, scoring and vectors."""
