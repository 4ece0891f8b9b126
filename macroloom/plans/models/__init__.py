"""Queries that fit simple models to series."""
