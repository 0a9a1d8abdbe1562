"""Backfill a streaming job by replaying stored data in instalments.

The job stops after each instalment and resumes from its checkpoint for the next, just as it does when
a scheduler runs it periodically.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.sources import storage
from playtally.sources.line_archive import restore_parts
from playtally.sources.scratch import new_scratch_path
from playtally.sources.watched import file_stream_reader
from playtally.streaming.ingest import read_ingested, start_ingest
from playtally.streaming.job import StreamJob


def backfill(job: StreamJob, df: DataFrame, instalments: int = 2) -> DataFrame:
    """Replay ``df`` through a new ``job``, in arbitrary order, and return its result."""
    df = df.select(*job.input_columns)

    def stage_files(path: str) -> None:
        split_df = df.withColumn("instalment", F.floor(F.rand(seed=0) * instalments))
        split_df.write.partitionBy("instalment").parquet(path)

    for input_dir in _simulate_file_arrivals(job.spark, stage_files, instalments):
        job.catch_up(file_stream_reader(job.spark, df.schema).parquet(input_dir))
    return job.result()


def backfill_delivery(
    lines_df: DataFrame, table_path: str, checkpoint_dir: str, instalments: int = 2
) -> DataFrame:
    """Replay the files of an archived delivery into a new Parquet table at ``table_path`` and return its rows."""
    spark = lines_df.sparkSession
    split_df = lines_df.withColumn("instalment", F.pmod("file_id", F.lit(instalments)))
    for input_dir in _simulate_file_arrivals(
        spark,
        lambda path: restore_parts(split_df, path, under=["instalment"]),
        instalments,
    ):
        start_ingest(
            spark, input_dir, table_path, checkpoint_dir, availableNow=True
        ).awaitTermination()
    return read_ingested(spark, table_path)


def _simulate_file_arrivals(
    spark: SparkSession, stage_files: Callable[[str], None], instalments: int
) -> Iterator[str]:
    """Stage one partition per instalment, then yield the input directory after moving each one into it."""
    scratch_dir = new_scratch_path(spark, "backfill")
    staging_dir = f"{scratch_dir}/staged"
    input_dir = f"{scratch_dir}/inbox"
    stage_files(staging_dir)
    storage.make_folder(spark, input_dir)
    for partition in (f"instalment={index}" for index in range(instalments)):
        if storage.exists(spark, f"{staging_dir}/{partition}"):
            storage.move(
                spark, f"{staging_dir}/{partition}", f"{input_dir}/{partition}"
            )
        yield input_dir
