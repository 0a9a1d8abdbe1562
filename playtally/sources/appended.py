"""An append-only Parquet table with one partition per streaming micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources import storage
from playtally.sources.scratch import unique_name


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append ``df`` unless this batch is already committed. Readers never see a partial batch."""
    spark = df.sparkSession
    partition_path = f"{table_path}/batch={batch_id}"
    if not storage.exists(spark, partition_path):
        staging_path = f"{table_path}/_{unique_name('attempt')}"
        df.write.parquet(staging_path)
        storage.move(spark, staging_path, partition_path)


def read_batches(
    spark: SparkSession, table_path: str, schema: StructType | str
) -> DataFrame:
    """Read all batches, returning an empty DataFrame if nothing has been appended."""
    paths = [table_path] if storage.exists(spark, table_path) else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")
