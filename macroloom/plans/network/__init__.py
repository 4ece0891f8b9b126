"""Indicator graph queries."""
