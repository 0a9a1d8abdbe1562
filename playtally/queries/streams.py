"""Streaming jobs, each backfilled from a full stored table with a stop and restart partway through."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.sources.dataset import read_delivery_lines, landed_sales, revision_feed
from playtally.sources.scratch import new_scratch_path
from playtally.streaming.backfill import backfill, backfill_delivery
from playtally.streaming.monitoring import DailyRevisions, RevisionAlerts
from playtally.streaming.releases import CurrentReleases, TopTitles
from playtally.streaming.totals import DimensionTotals, ReleasesPerYear


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered file as it arrives and append its typed rows to a table exactly once."""
    table_path = new_scratch_path(spark, "ingested")
    checkpoint_path = new_scratch_path(spark, "progress")
    return cast_decimals_to_double(
        backfill_delivery(
            read_delivery_lines(spark, data_dir), table_path, checkpoint_path
        )
    )


def stream_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the publisher, platform and genre totals as sales rows arrive."""
    job = DimensionTotals(spark, new_scratch_path(spark, "dimension_totals"))
    return cast_decimals_to_double(backfill(job, landed_sales(spark, data_dir)))


def stream_releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the distinct title count per release year as sales rows arrive."""
    job = ReleasesPerYear(spark, new_scratch_path(spark, "releases_per_year"))
    return backfill(job, landed_sales(spark, data_dir))


def stream_current_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each release as revisions arrive."""
    job = CurrentReleases(spark, new_scratch_path(spark, "current_releases"))
    return cast_decimals_to_double(backfill(job, revision_feed(spark, data_dir)))


def stream_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the all-time top ten titles as revisions increase, decrease or delete sales."""
    job = TopTitles(
        spark, new_scratch_path(spark, "top_titles"), landed_sales(spark, data_dir)
    )
    return cast_decimals_to_double(backfill(job, revision_feed(spark, data_dir)))


def stream_daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count revisions, deletes and late arrivals per day and platform."""
    job = DailyRevisions(spark, new_scratch_path(spark, "daily_revisions"))
    return backfill(job, revision_feed(spark, data_dir))


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming revisions that are invalid or decrease a release's lifetime sales."""
    job = RevisionAlerts(
        spark, new_scratch_path(spark, "revision_alerts"), landed_sales(spark, data_dir)
    )
    return cast_decimals_to_double(backfill(job, revision_feed(spark, data_dir)))
