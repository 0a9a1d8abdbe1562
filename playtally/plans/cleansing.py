"""The cleansing job: canonicalize labels, impute missing values, deduplicate releases and curate the result."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.sieve import split_by_bloom_filter
from playtally.plans.cleaning import (
    apply_types,
    fill_missing_regions,
    fill_missing_years,
    deduplicate_by_release,
    repair_year_and_total,
)
from playtally.plans.curation import curate
from playtally.plans.titles import canonicalize_labels
from playtally.schema import COLUMNS, RELEASE_KEY
from playtally.sources.catalog import replace_table
from playtally.sources.scratch import materialize


class CleansingResult(NamedTuple):
    """The two tables written by a cleansing run. Every input row is in exactly one of them."""

    catalog: DataFrame
    review: DataFrame


def cleanse_catalog(
    raw_df: DataFrame, table_name: str, base_path: str | None = None
) -> CleansingResult:
    """Overwrite ``table_name`` and ``<table_name>_review`` in subdirectories of ``base_path`` or the warehouse.

    The catalog has one curated row per release, with the number of input rows it represents in ``row_count``.
    The review table holds the removed duplicates with their raw values, plus the ``release_name`` and
    ``release_platform`` of the matching catalog row.
    """
    # Materialize to keep the row IDs stable. They determine each row's output table, even among identical rows.
    indexed_df = canonicalize_labels(
        raw_df.select(*COLUMNS, F.struct(*COLUMNS).alias("landed"))
    )
    indexed_df = fill_missing_regions(apply_types(indexed_df)).withColumn(
        "number", F.monotonically_increasing_id()
    )
    indexed_df = materialize(indexed_df, "unified")
    deduplicated_df = deduplicate_by_release(
        repair_year_and_total(fill_missing_years(indexed_df, rescan=True)),
        "landed",
        rescan=True,
    )

    # Anti-join on row IDs only, so the raw values of nearly all retained rows avoid a shuffle.
    duplicate_ids_df = indexed_df.select("number").join(
        deduplicated_df.select("number").hint("merge"), "number", "left_anti"
    )
    duplicate_ids_df = materialize(duplicate_ids_df, "removed")
    duplicates_df = split_by_bloom_filter(indexed_df, duplicate_ids_df, "number")[
        0
    ].join(duplicate_ids_df.hint("merge"), "number", "left_semi")
    review_df = duplicates_df.select(
        "landed.*", *(F.col(key).alias(f"release_{key}") for key in RELEASE_KEY)
    )
    catalog_df = curate(deduplicated_df, carry=["row_count"], source=indexed_df)
    return CleansingResult(
        replace_table(catalog_df, table_name, base_path),
        replace_table(review_df, f"{table_name}_review", base_path),
    )
