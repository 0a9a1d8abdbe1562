"""Monitoring for the revision feed. Duplicate revisions count once, however far apart they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.measures import row_sum
from playtally.functions.predicates import all_not_null
from playtally.operators.joins import left_join
from playtally.operators.totals import sum_by
from playtally.plans.cleaning import apply_types, clean
from playtally.plans.revisions import is_delete
from playtally.schema import REGIONS, RELEASE_KEY
from playtally.sources.appended import append_batch, read_batches
from playtally.sources.sizing import measured
from playtally.streaming.buckets import BUCKET_COLUMN, TitleBuckets
from playtally.streaming.job import StreamJob, deduplicate_stream

_DAILY_GROUP_KEYS = ("day", "platform")
_COUNT_COLUMNS = ("revision_count", "delete_count", "late_count")
_RELEASE_KEY_SCHEMA = "name string, platform string"
_ALERT_SCHEMA = f"revision_id bigint, {_RELEASE_KEY_SCHEMA}, alert string, revised_total decimal(21,2), landed_total decimal(21,2)"


class DailyRevisions(StreamJob):
    """Count revisions, deletes and late arrivals by platform and revision date.

    There is no watermark, because it would drop the late revisions that ``late_count`` measures.
    """

    input_columns = (
        "revision_id",
        "revised_at",
        "received_at",
        "change_kind",
        "platform",
    )

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self._late_after_hours = late_after_hours
        schema = "day date, platform string, revision_count bigint, delete_count bigint, late_count bigint"
        self._counts = self._table("counts", schema, self._add_up)

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return sum_by(
            counts_df, _DAILY_GROUP_KEYS, {column: column for column in _COUNT_COLUMNS}
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        late_cutoff = F.col("revised_at") + F.make_dt_interval(
            hours=F.lit(self._late_after_hours)
        )
        events_df = stream_df.select(
            "revision_id",
            F.col("revised_at").cast("date").alias("day"),
            "platform",
            is_delete().alias("is_delete"),
            (F.col("received_at") > late_cutoff).alias("is_late"),
        )
        return deduplicate_stream(events_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*_DAILY_GROUP_KEYS).agg(
            F.count("*"), F.count_if("is_delete"), F.count_if("is_late")
        )
        self._counts.add(counts_df.toDF(*_DAILY_GROUP_KEYS, *_COUNT_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class RevisionAlerts(StreamJob):
    """Emit one ``alert`` for each revision with a null key column, a null total, or a total below the landed one.

    The first batch stores each release's landed total. After that, each batch reads only the buckets of its own
    titles and appends only its own alerts.
    """

    input_columns = ("revision_id", "change_kind", *RELEASE_KEY, *REGIONS)

    def __init__(self, spark: SparkSession, folder: str, landed: DataFrame) -> None:
        super().__init__(spark, folder)
        self._landed = landed
        self._buckets = TitleBuckets(f"{folder}/buckets", landed)
        schema = (
            f"{_RELEASE_KEY_SCHEMA}, landed_total decimal(21,2), {BUCKET_COLUMN} int"
        )
        self._landed_totals = self._table(
            "landed_totals", schema, partition_by=BUCKET_COLUMN
        )
        self._alerts = f"{folder}/alerts"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        upserts_df = apply_types(stream_df.filter(~is_delete())).withColumn(
            "revised_total", row_sum(REGIONS)
        )
        return deduplicate_stream(
            upserts_df.select("revision_id", *RELEASE_KEY, "revised_total")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alert_type = (
            F.when(F.isnull("name") | F.isnull("platform"), "no_key")
            .when(F.isnull("revised_total"), "no_total")
            .when(F.col("revised_total") < F.col("landed_total"), "decrease")
        )
        if not self._landed_totals.live_folders():
            by_release = clean(self._landed.filter(all_not_null(*RELEASE_KEY))).groupBy(
                *RELEASE_KEY
            )
            self._landed_totals.replace(
                self._buckets.assign(
                    by_release.agg(F.max("global_sales").alias("landed_total"))
                )
            )
        with measured(batch_df) as revisions_df:
            flagged_df = left_join(
                revisions_df, self.landed_totals_of(revisions_df), RELEASE_KEY
            ).select(
                "revision_id",
                *RELEASE_KEY,
                alert_type.alias("alert"),
                "revised_total",
                "landed_total",
            )
            append_batch(
                flagged_df.filter(F.isnotnull("alert")), self._alerts, batch_id
            )

    def landed_totals_of(self, revisions_df: DataFrame) -> DataFrame:
        """Look up the stored ``landed_total`` for each distinct release key in ``revisions_df``."""
        totals_df = self._landed_totals.read(self._buckets.of(revisions_df)).drop(
            BUCKET_COLUMN
        )
        return totals_df.join(
            revisions_df.select(*RELEASE_KEY).distinct(), list(RELEASE_KEY)
        )

    def result(self) -> DataFrame:
        return read_batches(self.spark, self._alerts, _ALERT_SCHEMA)
