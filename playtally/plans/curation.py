"""Build the curated table: repaired rows with consecutive ranks and group totals."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.joins import sample_hot_keys
from playtally.operators.ordering import descending_by
from playtally.operators.packing import Packing
from playtally.operators.ranking import global_rank
from playtally.operators.totals import (
    join_group_totals,
    materialize_group_totals,
    group_total_by,
)
from playtally.plans.cleaning import repair_year_and_total
from playtally.plans.packed_sales import packed_group_total, build_sales_packing
from playtally.schema import COLUMNS, GROUP_TOTAL_COLUMNS, REGIONS
from playtally.sources.scratch import materialize

# Highest sales first. Ties are broken by the supplied rank and then by every other column, so the order is
# deterministic except among identical rows.
RANK_ORDER = descending_by(
    "global_sales", "rank", "name", "platform", "year", "genre", "publisher", *REGIONS
)
# Join on publisher first: large publishers account for most rows, and those can be joined without a shuffle.
_JOIN_ORDER = ("publisher", "platform", "genre")
_TITLE_TOTAL_COLUMN = GROUP_TOTAL_COLUMNS["name"]


class CurationResult(NamedTuple):
    """The curated ``rows`` and the materialized ``totals`` tables joined to them, keyed by dimension."""

    rows: DataFrame
    totals: dict[str, DataFrame]


def rerank(repaired_df: DataFrame, packing: Packing | None = None) -> DataFrame:
    """Replace the supplied rank with the 1-based row number in `RANK_ORDER`, unpacking if ``packing`` is given."""
    return global_rank(repaired_df, RANK_ORDER, "rank", packing)


def curate(
    typed_df: DataFrame, carry: Sequence[str] = (), source: DataFrame | None = None
) -> DataFrame:
    """Repair and rerank the rows, and add their title, publisher, platform and genre totals.

    Packed rows are shuffled twice: by title for the title total, then by rank. Ranking materializes them once, and the
    other totals are computed from that copy. Columns in ``carry`` pass through and come last. ``source`` is a cheaper
    DataFrame to sample for hot ``name`` keys; it only affects load balancing.
    """
    return _add_dimension_totals(
        _rank_with_title_totals(typed_df, carry, source), carry
    ).rows


def build_curation(typed_df: DataFrame, carry: Sequence[str] = ()) -> CurationResult:
    """Return the result of `curate` along with its totals tables, so reports can reuse them."""
    ranked_df = _rank_with_title_totals(typed_df, carry)
    curated_df, totals = _add_dimension_totals(ranked_df, carry)
    return CurationResult(
        curated_df,
        totals
        | materialize_group_totals(ranked_df, {"name": _TITLE_TOTAL_COLUMN}, REGIONS),
    )


def _rank_with_title_totals(
    typed_df: DataFrame, carry: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    repaired_df = repair_year_and_total(typed_df).select(*COLUMNS, *carry)
    packing = build_sales_packing(repaired_df, crowded=F.isnull(_TITLE_TOTAL_COLUMN))

    # Salt hot keys to spread their rows across tasks. Their totals are joined in after ranking.
    hot_keys_df = sample_hot_keys(
        typed_df if source is None else source, ["name"]
    ).withColumn("_busy", F.lit(True))
    salt = F.when(
        F.col("_busy") | F.isnull("name"),
        F.hash(F.spark_partition_id(), "rank", "_figures"),
    )
    salted_df = (
        packing.pack(repaired_df)
        .join(F.broadcast(hot_keys_df), "name", "left")
        .withColumn("_salt", salt)
        .drop("_busy")
    )
    total = F.when(
        F.isnull("_salt"),
        packed_group_total(repaired_df, Window.partitionBy("name", "_salt")),
    )
    ranked_df = rerank(
        salted_df.repartition("name", "_salt")
        .withColumn(_TITLE_TOTAL_COLUMN, total)
        .drop("_salt"),
        packing,
    )

    hot_key_totals_df = group_total_by(
        ranked_df.join(F.broadcast(hot_keys_df), "name", "left_semi"),
        "name",
        REGIONS,
        "_total",
    )
    joined_df = ranked_df.join(
        F.broadcast(materialize(hot_key_totals_df, "busy")), "name", "left"
    )
    return joined_df.withColumn(
        _TITLE_TOTAL_COLUMN, F.coalesce(_TITLE_TOTAL_COLUMN, "_total")
    ).drop("_total")


def _add_dimension_totals(ranked_df: DataFrame, carry: Sequence[str]) -> CurationResult:
    totals = materialize_group_totals(
        ranked_df, {key: GROUP_TOTAL_COLUMNS[key] for key in _JOIN_ORDER}, REGIONS
    )
    return CurationResult(
        join_group_totals(ranked_df, totals, rescan=True).select(
            *COLUMNS, *GROUP_TOTAL_COLUMNS.values(), *carry
        ),
        totals,
    )


def compute_rank_shifts(repaired_df: DataFrame) -> DataFrame:
    """Return each row's recomputed rank, supplied rank and ``places_gained`` (supplied minus recomputed)."""
    df = repaired_df.select(
        F.col("rank").alias("supplied_rank"), "name", "platform", "global_sales"
    )
    ranked_df = global_rank(
        df, descending_by("global_sales", "supplied_rank", "name", "platform"), "rank"
    )
    places_gained = F.col("supplied_rank") - F.col("rank")
    return ranked_df.select("rank", *df.columns, places_gained.alias("places_gained"))
