"""Predefined queries. Each takes a SparkSession and a sales data directory and returns a DataFrame.

The companion ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
