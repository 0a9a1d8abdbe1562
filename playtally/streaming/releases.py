"""Maintain the current state of releases and titles from a revision feed with late data, duplicates and deletes.

Deletes are stored as tombstones and filtered out on read, so an older revision that arrives
late cannot restore a deleted release.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.measures import group_total
from playtally.functions.predicates import all_not_null
from playtally.operators.ordering import descending_by
from playtally.operators.top import top_k, top_k_with_row_number
from playtally.operators.totals import sum_by, group_total_by
from playtally.plans.cleaning import apply_types, clean
from playtally.plans.reports import DEFAULT_TOP_K
from playtally.plans.revisions import is_delete, filter_valid_keys, latest_revisions
from playtally.schema import REGIONS, RELEASE_KEY, REVISION_SCHEMA
from playtally.sources.versioned import CombineFn, VersionedTable
from playtally.streaming.buckets import BUCKET_COLUMN, TitleBuckets
from playtally.streaming.job import StreamJob

_TITLE_TOTAL_SCHEMA = "name string, total_sales decimal(38,2)"
_REGIONAL_SUMS_SCHEMA = ", ".join(f"{region} decimal(28,2)" for region in REGIONS)


class _ReleaseJob(StreamJob):
    """A job that keeps each release's latest revision in a table, and so needs no streaming state."""

    input_columns = REVISION_SCHEMA.names
    output_mode = "append"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_keys(stream_df)


class CurrentReleases(_ReleaseJob):
    """Maintain the latest revision of each release. A batch upserts only the releases it contains."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._releases = self._table("releases", REVISION_SCHEMA, latest_revisions)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._releases.add(latest_revisions(batch_df), batch_id)

    def result(self) -> DataFrame:
        current_df = clean(self._releases.read().filter(~is_delete()))
        return current_df.select(
            *RELEASE_KEY, "revision_id", "year", "genre", "publisher", "global_sales"
        )


class TopTitles(_ReleaseJob):
    """Maintain the all-time top ``k`` titles of a landed table, refreshed after each batch of revisions.

    The first batch stores the landed totals of every release and title. After that, each batch recomputes only
    the affected titles, from their buckets. Since totals can decrease, any title may enter the top ``k``; landed
    titles are stored sorted by total, so that Parquet data skipping prunes those below the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landed: DataFrame,
        k: int = DEFAULT_TOP_K,
    ) -> None:
        super().__init__(spark, folder)
        self._landed = apply_types(landed).filter(all_not_null("name"))
        self._k = k
        self._buckets = TitleBuckets(f"{folder}/buckets", landed)
        self._landed_releases = self._bucketed(
            "landed_releases", f"name string, platform string, {_REGIONAL_SUMS_SCHEMA}"
        )
        self._landed_titles = self._table("landed_titles", _TITLE_TOTAL_SCHEMA)
        self._releases = self._bucketed(
            "releases", REVISION_SCHEMA.toDDL(), latest_revisions
        )
        revised_title_schema = (
            f"{_TITLE_TOTAL_SCHEMA}, has_rows boolean, batch_id bigint"
        )
        self._revised_titles = self._bucketed(
            "revised_titles", revised_title_schema, self._newest
        )
        self._top = self._table("top", f"position int, {_TITLE_TOTAL_SCHEMA}")

    def _bucketed(
        self, name: str, schema_ddl: str, combine: CombineFn | None = None
    ) -> VersionedTable:
        return self._table(
            name, f"{schema_ddl}, {BUCKET_COLUMN} int", combine, BUCKET_COLUMN
        )

    @staticmethod
    def _newest(titles_df: DataFrame) -> DataFrame:
        columns = ("total_sales", "has_rows", "batch_id", BUCKET_COLUMN)
        return titles_df.groupBy("name").agg(
            *(F.max_by(column, "batch_id").alias(column) for column in columns)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._landed_titles.live_folders():
            regional_sums_df = sum_by(
                self._landed, RELEASE_KEY, {region: region for region in REGIONS}
            )
            self._landed_releases.replace(self._buckets.assign(regional_sums_df))
            self._landed_titles.replace(
                self._totals(self._landed_releases.read()).orderBy(
                    F.desc("total_sales")
                )
            )
        names_df = self._releases.add(
            self._buckets.assign(latest_revisions(batch_df)), batch_id
        ).select("name")
        totals_df = self._current_totals(names_df).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        totals_df = self._revised_titles.add(self._buckets.assign(totals_df), batch_id)
        self._top.replace(
            self._best(self._contenders(totals_df.select("name", "total_sales")))
        )

    def result(self) -> DataFrame:
        return (
            self._top.read()
            if self._top.live_folders()
            else self._best(self._totals(self._landed))
        )

    @staticmethod
    def _totals(releases_df: DataFrame) -> DataFrame:
        totals_df = group_total_by(releases_df, "name", REGIONS, "total_sales")
        return totals_df.withColumn(
            "total_sales", F.col("total_sales").cast("decimal(38,2)")
        )

    def _current_totals(self, names_df: DataFrame) -> DataFrame:
        """Recompute totals for the titles in ``names_df``. Both sides of the release join have one row per key."""
        bucket_filter = self._buckets.of(names_df)
        revised_df = self._releases.read(bucket_filter).join(
            names_df, "name", "left_semi"
        )
        landed_df = self._landed_releases.read(bucket_filter).drop(BUCKET_COLUMN)
        unchanged_df = landed_df.join(names_df, "name", "left_semi").join(
            revised_df, list(RELEASE_KEY), "left_anti"
        )
        upserts_df = apply_types(revised_df.filter(~is_delete())).select(
            *RELEASE_KEY, *REGIONS
        )
        releases_df = unchanged_df.unionByName(upserts_df).withColumn(
            "is_release", F.lit(True)
        )
        # Union the names so that a title still gets a row after its last release is deleted.
        return (
            releases_df.unionByName(names_df, allowMissingColumns=True)
            .groupBy("name")
            .agg(
                group_total(REGIONS).cast("decimal(38,2)").alias("total_sales"),
                (F.count("is_release") > 0).alias("has_rows"),
            )
        )

    def _contenders(self, changed_df: DataFrame) -> DataFrame:
        """Return top-k candidates, pruned by the k-th highest total among the previous top and ``changed_df``."""
        known_totals_df = (
            self._top.read()
            .drop("position")
            .join(changed_df, "name", "left_anti")
            .union(changed_df)
        )
        top_rows = top_k(
            known_totals_df.filter(all_not_null("total_sales")),
            descending_by("total_sales"),
            self._k,
        ).collect()
        meets_threshold = (
            F.col("total_sales") >= top_rows[-1].total_sales
            if len(top_rows) == self._k
            else F.lit(True)
        )

        landed_df = self._landed_titles.read(meets_threshold)
        # A stored total may be stale, so use it only to select the buckets to read.
        candidate_names_df = landed_df.select("name").union(
            self._revised_titles.read(meets_threshold).select("name")
        )
        revised_df = self._revised_titles.read(self._buckets.of(candidate_names_df))
        return landed_df.join(revised_df, "name", "left_anti").union(
            revised_df.filter("has_rows").select(*landed_df.columns)
        )

    def _best(self, titles_df: DataFrame) -> DataFrame:
        ranked_df = top_k_with_row_number(
            titles_df, descending_by("total_sales", "name"), self._k, "position"
        )
        return ranked_df.select("position", "name", "total_sales")
