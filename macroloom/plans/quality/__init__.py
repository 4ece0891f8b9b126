"""Data-quality and monitoring queries."""
