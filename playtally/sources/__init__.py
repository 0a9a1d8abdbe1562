"""Readers and writers: CSV files, catalog tables, Parquet folders and scratch space."""
