"""Helpers for comparing corpus query results with DuckDB results."""

from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run against the documents in ``data_dir``."""
    documents_cte = (
        f"WITH documents AS (FROM read_parquet('{data_dir}/documents.parquet'))"
    )
    assert_matches_sql(df, f"{documents_cte} FROM ({sql})", data_dir)
