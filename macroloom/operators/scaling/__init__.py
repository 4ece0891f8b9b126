"""Utilities for distributing rankings, joins and pairwise comparisons across the cluster."""
