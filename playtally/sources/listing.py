"""Directory listings as DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """List ``path``, ``size_bytes`` and ``modified_at`` for each data file under ``base_dir`` without opening it.

    Empty files and files whose names start with a dot or an underscore are excluded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base_dir)
    )
    return files.filter(F.col("length") > 0).select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
