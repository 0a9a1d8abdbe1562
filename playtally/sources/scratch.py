"""Scratch storage in the cluster's shared checkpoint directory.

Each Spark application writes under ``playtally-<application id>``. The library never deletes this data,
because the DataFrames it returns still read from it; leave cleanup to the directory's retention policy.
"""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.sources import storage


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-"))
    return sc.getCheckpointDir()


def unique_name(purpose: str) -> str:
    """Generate a unique name for a table, view or directory."""
    return f"{purpose}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{_shared_folder(spark)}/playtally-{spark.sparkContext.applicationId}/{unique_name(purpose)}"


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and return a DataFrame that reads them back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, the copy is columnar and has
    size statistics, so Spark can prune columns downstream and decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_each(
    rows: DataFrame, purpose: str, partition_col: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize ``rows`` in one partitioned write and return a DataFrame per partition value in ``names``.

    The values must not need escaping in a partition path.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.partitionBy(partition_col).parquet(path)
    partitions = storage.list_children(spark, path)
    reader = spark.read.schema(rows.drop(partition_col).schema)
    return {
        name: reader.parquet(
            *(
                f"{path}/{part}"
                for part in partitions
                if part == f"{partition_col}={name}"
            )
        )
        for name in names
    }
