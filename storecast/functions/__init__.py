"""Column expressions for date parts, encodings, error metrics and deterministic random values."""
