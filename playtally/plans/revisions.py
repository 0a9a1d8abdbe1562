"""Apply the revision feed: upserts and deletes of individual releases.

Each revision is a full snapshot of a release's lifetime sales, so only the latest one applies, ordered by
``revised_at`` and then ``revision_id``. Revisions with a null name or platform are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.measures import group_total
from playtally.functions.predicates import all_not_null
from playtally.operators.joins import anti_join, left_join
from playtally.operators.ordering import SortKey, ascending
from playtally.operators.ranking import with_neighbours
from playtally.operators.reshaping import unpivot_dimensions
from playtally.operators.top import top_k_per_group
from playtally.plans.cleaning import apply_types, clean
from playtally.plans.curation import curate
from playtally.schema import COLUMNS, LABELS, REGIONS, RELEASE_KEY
from playtally.sources.versioned import VersionedTable

_REVISION_ORDER = ("revised_at", "revision_id")


def is_delete() -> Column:
    """Return whether a revision is a delete. Any other change kind, including null, is an upsert."""
    return F.col("change_kind").eqNullSafe("delete")


def filter_valid_keys(revisions: DataFrame) -> DataFrame:
    """Drop revisions with a null in any release key column."""
    return revisions.filter(all_not_null(*RELEASE_KEY))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each release, including deletes."""
    newest_first = [SortKey(column, descending=True) for column in _REVISION_ORDER]
    return top_k_per_group(
        filter_valid_keys(revisions), RELEASE_KEY, newest_first, 1, "_place"
    ).drop("_place")


def _get_latest_upserts(revisions: DataFrame) -> DataFrame:
    return (
        latest_revisions(revisions).filter(~is_delete()).select(*COLUMNS, "revision_id")
    )


def apply_revisions(landed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace all rows of each revised release with its latest revision, or drop them if it is a delete.

    ``revision_id`` identifies each row's source revision. Applying a feed is idempotent.
    """
    unchanged = anti_join(landed, revisions, RELEASE_KEY, rescan=True)
    return unchanged.unionByName(
        _get_latest_upserts(revisions), allowMissingColumns=True
    )


def merge_revisions(table: VersionedTable, revisions: DataFrame) -> None:
    """Merge a batch of revisions into a table with `MERGED_SCHEMA`. Read the result with `read_merged_rows`.

    The table retains each release's latest revision, including tombstones for deletes, so batches can arrive out of
    order or be replayed. The table is unchanged until the merge completes.
    """
    existing = table.read()
    unchanged = anti_join(
        existing.filter(F.isnull("revision_id")), revisions, RELEASE_KEY
    )
    candidates = existing.filter(F.isnotnull("revision_id")).union(
        revisions.select(*existing.columns)
    )
    table.replace(unchanged.unionByName(latest_revisions(candidates)))


def read_merged_rows(table: VersionedTable) -> DataFrame:
    """Read the table's non-deleted rows with their source ``revision_id``, which is null for unrevised rows."""
    return table.read().filter(~is_delete()).select(*COLUMNS, "revision_id")


def refresh_curated(
    table: VersionedTable, landed: DataFrame, revisions: DataFrame
) -> None:
    """Rebuild a stored curated table from the landed rows with revisions applied.

    This is a full refresh rather than an incremental update: one revision can change the rank of every row, and
    the supplied ranks used as tie-breakers exist only in the landed rows.
    """
    names = landed.select("name").union(revisions.select("name"))
    table.replace(curate(apply_types(apply_revisions(landed, revisions)), source=names))


def find_changed_totals(landed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``old_total`` and ``new_total`` for each label whose total is changed by the revisions.

    Each row is flagged as contributing to the old total, the new total or both, so one scan computes both totals.
    """
    revised_keys = (
        revisions.select(*RELEASE_KEY).distinct().withColumn("revised", F.lit(True))
    )
    existing = left_join(landed.select(*COLUMNS), revised_keys, RELEASE_KEY)
    flagged = existing.select(
        *COLUMNS, F.lit(True).alias("old"), F.isnull("revised").alias("new")
    ).union(_get_latest_upserts(revisions).select(*COLUMNS, F.lit(False), F.lit(True)))

    def sum_sales(flag: str) -> Column:
        return group_total(
            [F.when(F.col(flag), F.col(region)) for region in REGIONS]
        ).alias(f"{flag}_total")

    return (
        unpivot_dimensions(apply_types(flagged), LABELS, [*REGIONS, "old", "new"])
        .filter(F.isnotnull("label"))
        .groupBy("dimension", "label")
        .agg(sum_sales("old"), sum_sales("new"))
        .filter(~F.equal_null("old_total", "new_total"))
    )


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per release, with version numbers, validity intervals and total sales deltas."""
    sales = F.when(~is_delete(), F.col("global_sales")).alias("global_sales")
    versions = (
        clean(filter_valid_keys(revisions))
        .select(*RELEASE_KEY, *_REVISION_ORDER, is_delete().alias("deleted"), sales)
        .distinct()
    )
    with_lag_lead = with_neighbours(
        versions,
        RELEASE_KEY,
        ascending(*_REVISION_ORDER),
        ["revised_at", "global_sales"],
        source=filter_valid_keys(revisions),
    )
    return with_lag_lead.select(
        "revision_id",
        *RELEASE_KEY,
        F.col("ordinal").alias("version"),
        F.col("revised_at").alias("valid_from"),
        F.col("next.revised_at").alias("valid_to"),
        "deleted",
        "global_sales",
        (F.col("global_sales") - F.col("previous.global_sales")).alias("sales_change"),
    )
