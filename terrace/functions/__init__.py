"""Column expressions and type rules shared across jobs."""
