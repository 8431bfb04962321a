"""Column expressions for property lists, keys, JSON strings and timestamps."""
