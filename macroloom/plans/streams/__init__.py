"""Queries that run a streaming job until all available data is processed."""
