"""Queries on daily, weekly and monthly summaries."""
