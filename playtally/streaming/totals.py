"""Running totals and counts over a stream of landed sales rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.measures import group_total
from playtally.functions.predicates import all_not_null
from playtally.functions.years import truncate_to_year
from playtally.operators.reshaping import unpivot_dimensions
from playtally.operators.totals import sum_by
from playtally.plans.cleaning import apply_types
from playtally.schema import REGIONS
from playtally.streaming.job import StreamJob, deduplicate_stream


class DimensionTotals(StreamJob):
    """Maintain row counts and total sales per publisher, platform and genre. A batch writes only updated groups."""

    dimensions = ("publisher", "platform", "genre")
    input_columns = (*dimensions, *REGIONS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "dimension string, label string, row_count bigint, total_sales decimal(31,2)"
        self._totals = self._table("totals", schema, self._newest)

    @staticmethod
    def _newest(totals_df: DataFrame) -> DataFrame:
        # A label's row count increases with every update, so the highest count identifies the latest total.
        return totals_df.groupBy("dimension", "label").agg(
            F.max("row_count").alias("row_count"),
            F.max_by("total_sales", "row_count").alias("total_sales"),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            unpivot_dimensions(apply_types(stream_df), self.dimensions, REGIONS)
            .filter(all_not_null("label"))
            .groupBy("dimension", "label")
            .agg(
                F.count("*").alias("row_count"),
                group_total(REGIONS).alias("total_sales"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class ReleasesPerYear(StreamJob):
    """Maintain an exact count of distinct titles per release year. A batch writes only its increments."""

    input_columns = ("name", "year")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = self._table(
            "counts", "year date, games_released bigint", self._add_up
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return sum_by(counts_df, ["year"], {"games_released": "games_released"})

    def changes(self, stream_df: DataFrame) -> DataFrame:
        titles_df = apply_types(stream_df).filter(all_not_null("name"))
        return deduplicate_stream(
            titles_df.withColumn("year", truncate_to_year(F.col("year")))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(
            batch_df.groupBy("year").agg(F.count("*").alias("games_released")), batch_id
        )

    def result(self) -> DataFrame:
        return self._counts.read()
