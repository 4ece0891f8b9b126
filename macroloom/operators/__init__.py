"""DataFrame transformations that process all series at once.

Observations are keyed by series and date, so each series has at most one row per calendar day.
Per-series windows and arrays rely on that bound. Unbounded groups (a source, a run, a geography,
a feed key, a graph hub) are pre-aggregated, salted or sorted across tasks instead.
"""
