"""Time series history and growth queries."""
