"""Structured Streaming jobs that incrementally update warehouse tables.

A revision replaces an existing value and can arrive arbitrarily late. Running aggregates would
double-count it and watermarks would drop it, so these jobs use neither. State lives in the tables:
each stored value records the revision that wrote it, and each micro-batch recomputes the affected
rows. Batches are therefore idempotent and can arrive in any order without changing the result.
"""
