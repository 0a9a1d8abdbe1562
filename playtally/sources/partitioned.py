"""Writers for Parquet tables partitioned by a single column."""

from pyspark.sql import DataFrame, DataFrameWriter


def partitioned_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer that partitions the output by ``partition_col``."""
    # Rebalancing stops each task from writing a small file per partition value, and splits skewed partitions.
    return df.hint("rebalance", partition_col).write.partitionBy(partition_col)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Create the table at ``path``, partitioned by ``partition_col``. Nulls get their own partition."""
    partitioned_writer(df, partition_col).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
    partitioned_writer(df, partition_col).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")
