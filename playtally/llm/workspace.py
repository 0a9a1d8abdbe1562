"""Intermediate tables scoped to a single operator call."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A context manager that writes intermediate tables to the shared checkpoint directory to survive executor loss.

    Intermediate results can be about as large as the corpus, so while the context is open Spark cleans up each
    step's shuffle files as soon as its table is written. The workspace's own directory is deleted on exit;
    use ``materialize`` for results that must outlive it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "workspace")
        self._tables = 0

    def __enter__(self) -> Self:
        self._setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._setting)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The result is valid until the context exits."""
        self._tables += 1
        path = f"{self._folder}/{self._tables:03d}-{name}"
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
        return self._spark.read.schema(df.schema).parquet(path)
