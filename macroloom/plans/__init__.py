"""Predefined queries. Each takes a SparkSession and a snapshot directory and returns a DataFrame.

A query runs operators or jobs on the snapshot tables with default parameters. Queries that write
use a new warehouse in the shared directory and never modify the snapshot. Each query has an
equivalent DuckDB .sql file alongside it, and the tests compare their results.
"""
