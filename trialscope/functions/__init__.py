"""Column expressions and the DuckDB fragments that state the same rules."""
