"""Size checks for choosing between local, broadcast and shuffle strategies."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, rows: int, rows_per_partition: int
) -> int:
    """Return enough partitions to use every core and limit each to roughly ``rows_per_partition`` rows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_partition))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> DataFrame | None:
    """Collect ``rows`` once into a local DataFrame, or return None if there are more than ``max_rows``."""
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return None
    return rows.sparkSession.createDataFrame(head, rows.schema).coalesce(1)


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the context, so that Spark plans joins with accurate size statistics."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
