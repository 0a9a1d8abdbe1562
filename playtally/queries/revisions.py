"""Batch queries over the revision feed. Tables are written to new folders in the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans import revisions
from playtally.plans.curation import curate
from playtally.queries.inputs import typed_sales
from playtally.schema import MERGED_SCHEMA
from playtally.sources.dataset import landed_sales, revision_feed
from playtally.sources.scratch import new_scratch_path
from playtally.sources.versioned import VersionedTable


def merge_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales table and merge release updates, inserts and deletes into it."""
    table = VersionedTable(spark, new_scratch_path(spark, "sales"), MERGED_SCHEMA)
    table.replace(landed_sales(spark, data_dir))
    revisions.merge_revisions(table, revision_feed(spark, data_dir))
    return revisions.read_merged_rows(table)


def recurate_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table and refresh its rows, ranks and totals from the revision feed."""
    curated = curate(typed_sales(spark, data_dir))
    table = VersionedTable(
        spark, new_scratch_path(spark, "curated"), curated.schema, compression="zstd"
    )
    table.replace(curated)
    revisions.refresh_curated(
        table, landed_sales(spark, data_dir), revision_feed(spark, data_dir)
    )
    return cast_decimals_to_double(table.read())


def revised_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, publisher, platform and genre totals changed by the revisions."""
    return cast_decimals_to_double(
        revisions.find_changed_totals(
            landed_sales(spark, data_dir), revision_feed(spark, data_dir)
        )
    )


def release_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised release with its validity period and sales delta."""
    return cast_decimals_to_double(
        revisions.build_version_history(revision_feed(spark, data_dir))
    )
