"""File sources for Structured Streaming."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

FILES_PER_BATCH = 10_000


def file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a recursive file stream reader that processes a backlog in micro-batches of bounded size."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # By default Spark silently skips files more than a week older than the latest file it has seen.
        maxFileAge="36500d",
    )
