"""Lightweight statistical models of sales, fitted on aggregates computed in Spark."""
