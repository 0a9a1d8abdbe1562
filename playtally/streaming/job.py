"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.sources.versioned import CombineFn, VersionedTable

# These jobs accept arbitrarily late data, so their state is unbounded. RocksDB keeps it off-heap, and
# changelog checkpointing writes only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A resumable streaming job whose result can be read after every micro-batch.

    The checkpoint and results are stored under ``folder``, on storage shared by the whole cluster. A new
    instance with the same folder resumes from that checkpoint. Spark replays an interrupted batch, so `store`
    must be idempotent.
    """

    input_columns: Sequence[str]
    output_mode = "update"
    snapshot_every = 20

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _table(
        self,
        name: str,
        schema: StructType | str,
        combine: CombineFn | None = None,
        partition_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            combine,
            self.snapshot_every,
            partition_by,
        )

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the changes to store."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of `changes` to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last stored batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        changes_df = self.changes(stream_df.select(*self.input_columns))
        writer = changes_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self.store
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # The query copies the session config when it starts.
        with _temporary_conf_defaults(self.spark, _STATE_STORE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas partial aggregation merges
    duplicates before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
