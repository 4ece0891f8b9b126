"""Queries that set up a warehouse and load data into it."""
