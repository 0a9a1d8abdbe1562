"""Hash bucketing by title, so that a batch reads only the partitions containing its titles."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.sources import storage
from playtally.sources.sizing import estimate_size_bytes

BUCKET_COLUMN = "bucket"

_TARGET_BUCKET_BYTES = 256 << 20
_FEWEST, _MOST = 8, 100_000


class TitleBuckets:
    """A job's hash buckets. The count is derived from the size of ``landed`` once and persisted in ``folder``."""

    def __init__(self, folder: str, landed: DataFrame) -> None:
        self._folder = folder
        self._landed = landed

    @cached_property
    def _count(self) -> int:
        spark = self._landed.sparkSession
        if not storage.list_children(spark, self._folder):
            num_buckets = min(
                max(estimate_size_bytes(self._landed) // _TARGET_BUCKET_BYTES, _FEWEST),
                _MOST,
            )
            storage.make_folder(spark, f"{self._folder}/{num_buckets}")
        return int(storage.list_children(spark, self._folder)[0])

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `BUCKET_COLUMN`, computed from the hash of ``name``."""
        return df.withColumn(
            BUCKET_COLUMN, F.pmod(F.xxhash64("name"), F.lit(self._count)).cast("int")
        )

    def of(self, df: DataFrame) -> Column:
        """Return a predicate matching the buckets of the titles in ``df``. Literal values enable partition pruning."""
        buckets = (
            self.assign(df.select("name")).select(BUCKET_COLUMN).distinct().collect()
        )
        return F.expr(
            f"{BUCKET_COLUMN} IN ({', '.join(str(row[0]) for row in buckets)})"
            if buckets
            else "false"
        )
