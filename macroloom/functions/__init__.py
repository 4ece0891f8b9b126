"""Column expressions based on Spark's built-in functions, and helpers for Arrow batches."""
