"""Column expressions: blank text, stable ids, times and sentiment labels."""
