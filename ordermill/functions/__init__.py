"""Column expressions used by the cleaning and loading steps."""
