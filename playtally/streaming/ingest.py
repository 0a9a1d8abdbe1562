"""Streaming ingestion of CSV files from an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.plans.cleaning import clean
from playtally.schema import LANDED_SCHEMA, REPAIRED_SCHEMA
from playtally.sources.appended import append_batch, read_batches
from playtally.sources.csv_files import watch_csv
from playtally.sources.watched import FILES_PER_BATCH


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    table: str,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
    **trigger: str | bool,
) -> StreamingQuery:
    """Clean every CSV file that arrives in ``input_dir`` and append its rows to the Parquet directory ``table``.

    The checkpoint at ``progress`` tracks processed files, and batch writes are idempotent,
    so every line is loaded exactly once across restarts. ``trigger`` is passed to ``DataStreamWriter.trigger``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(clean(batch_df), table, batch_id)

    writer = watch_csv(spark, input_dir, LANDED_SCHEMA, files_per_batch, write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(checkpointLocation=progress)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Read all batches that `start_ingest` has committed."""
    return read_batches(spark, table, REPAIRED_SCHEMA)
