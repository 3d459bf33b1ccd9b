"""Column expressions for epoch arithmetic, field parsing and report formatting."""
