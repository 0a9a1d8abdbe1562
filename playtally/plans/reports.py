"""The standard sales reports.

``typed`` is the typed table, with the source rank and total. ``sales`` is the cleaned table or a stored curated
table. No report needs the curated table's joins or global sort: each computes only the aggregates it returns.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.measures import group_total
from playtally.functions.years import in_year, since_year, year_start
from playtally.operators.ordering import SortKey, ascending, descending_by
from playtally.operators.reshaping import unpivot_dimensions
from playtally.operators.top import (
    top_k,
    top_k_with_row_number,
    top_k_per_group,
    top_k_with_overall_rank,
    filter_top_k_candidates,
)
from playtally.operators.totals import count_distinct_by, sum_by, group_total_by
from playtally.plans.cleaning import repair_year_and_total
from playtally.plans.curation import RANK_ORDER, CurationResult
from playtally.schema import COLUMNS, GROUP_TOTAL_COLUMNS, REGIONS
from playtally.sources.scratch import materialize_each

DEFAULT_TOP_K = 10

_RANKED_COLUMNS = ("rank", "name", "platform", "global_sales", "year")


def top_by_source_rank(
    typed: DataFrame, k: int = DEFAULT_TOP_K, genre_contains: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows by source rank. Null ranks sort first so that they are easy to spot."""
    if genre_contains is not None:
        typed = typed.filter(F.col("genre").contains(genre_contains))
    sort_keys = [SortKey("rank", nulls_first=True), *ascending(*COLUMNS[1:])]
    return top_k(filter_top_k_candidates(typed, sort_keys[0], k), sort_keys, k)


def leaderboard(
    sales: DataFrame,
    dimension: str,
    k: int | None = DEFAULT_TOP_K,
    out: str = "total_sales",
) -> DataFrame:
    """Return the top ``k`` labels of a dimension by all-time sales, or all labels if ``k`` is None."""
    return top_k(
        group_total_by(sales, dimension, REGIONS, out), descending_by(out, dimension), k
    )


def top_ranked(
    sales: DataFrame, k: int = DEFAULT_TOP_K, since: int | None = None
) -> DataFrame:
    """Return the top ``k`` releases by sales with their all-time rank. The ``since`` year filter preserves ranks."""
    rows = sales.select(*_RANKED_COLUMNS)
    sort_keys = [key for key in RANK_ORDER if key.column in _RANKED_COLUMNS]
    if since is None:
        ranked = top_k_with_row_number(rows, sort_keys, k, "rank")
    else:
        ranked = top_k_with_overall_rank(
            rows, sort_keys, since_year(F.col("year"), since), k, "rank"
        )
    return ranked.withColumn("rank", F.col("rank").cast("bigint")).orderBy("rank")


def top_on_platform(
    sales: DataFrame, platform: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` rows by sales for one platform. Rows with the same title are not aggregated."""
    releases = sales.filter(F.col("platform") == platform).select(
        "name", "platform", "global_sales"
    )
    return top_k(releases, descending_by("global_sales", "name"), k)


def top_titles_released(
    sales: DataFrame, year: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` titles with a release in ``year``, ranked by sales across *all* years."""
    titles = sales.groupBy("name").agg(
        F.bool_or(in_year(F.col("year"), year)).alias("released"),
        F.when(F.isnotnull("name"), group_total(REGIONS)).alias("game_total_sales"),
    )
    released_titles = titles.filter("released").select(
        "name", year_start(year).alias("year"), "game_total_sales"
    )
    return top_k(released_titles, descending_by("game_total_sales", "name"), k)


def top_in_genre_year(
    sales: DataFrame, genre: str, year: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` titles by sales, counting only releases that exactly match ``genre`` and ``year``."""
    releases = sales.filter((F.col("genre") == genre) & in_year(F.col("year"), year))
    return _top_titles(releases, "global_sales", "total_sales", k)


def top_in_region_year(
    sales: DataFrame, region: str, year: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` titles by sales in one region, such as ``eu_sales``, counting only releases in ``year``."""
    if region not in REGIONS:
        raise ValueError(f"region must be one of {REGIONS}, not {region!r}")
    return _top_titles(
        sales.filter(in_year(F.col("year"), year)), region, f"total_{region}", k
    )


def _top_titles(releases: DataFrame, measure: str, out: str, k: int) -> DataFrame:
    return top_k(
        sum_by(releases, ["name"], {measure: out}), descending_by(out, "name"), k
    )


def publisher_trend(sales: DataFrame, publisher: str) -> DataFrame:
    """Return one publisher's sales by release year, ordered by year descending with nulls last."""
    releases = sales.filter(F.col("publisher") == publisher)
    return sum_by(
        releases, ["year", "publisher"], {"global_sales": "total_sales"}
    ).orderBy(F.desc("year"))


def title_years(sales: DataFrame, name: str) -> DataFrame:
    """Return the release year of every row for the given title."""
    return sales.filter(F.col("name") == name).select("name", "year")


def releases_per_year(sales: DataFrame) -> DataFrame:
    """Count distinct titles per release year, ordered by year descending with nulls last."""
    return count_distinct_by(sales, ["year"], "name", "games_released").orderBy(
        F.desc("year")
    )


@dataclass(frozen=True)
class ReportOptions:
    """Row limit and filter values for the standard reports."""

    k: int = DEFAULT_TOP_K
    genre: str = "Action"
    genre_year: int = 2010
    since_year: int = 2010
    platform: str = "PS4"
    release_year: int = 2001
    region: str = "eu_sales"
    region_year: int = 2012
    publisher: str = "Activision"
    title: str = "Just Cause 2"


DEFAULTS = ReportOptions()

_ReportBuilder = Callable[[DataFrame, ReportOptions], DataFrame]

_TYPED_REPORT_BUILDERS: dict[str, _ReportBuilder] = {
    "top_by_supplied_rank": lambda df, opts: top_by_source_rank(df, opts.k),
    "top_action_by_supplied_rank": lambda df, opts: top_by_source_rank(
        df, opts.k, opts.genre
    ),
}
# Maps each leaderboard to its dimension and total column. The genre leaderboard has no row limit.
_LEADERBOARDS = {
    "top_titles_all_time": ("name", "total_sales"),
    "genre_leaderboard": ("genre", "total_sales"),
    "top_platforms": ("platform", "platform_total_sales"),
    "top_publishers": ("publisher", "publisher_total_sales"),
}
_REPAIRED_REPORT_BUILDERS: dict[str, _ReportBuilder] = {
    "top_ranked_releases": lambda df, opts: top_ranked(df, opts.k),
    "top_ranked_since_year": lambda df, opts: top_ranked(df, opts.k, opts.since_year),
    "top_releases_on_platform": lambda df, opts: top_on_platform(
        df, opts.platform, opts.k
    ),
    "top_titles_released_in_year": lambda df, opts: top_titles_released(
        df, opts.release_year, opts.k
    ),
    "top_titles_in_genre_year": lambda df, opts: top_in_genre_year(
        df, opts.genre, opts.genre_year, opts.k
    ),
    "top_titles_in_region_year": lambda df, opts: top_in_region_year(
        df, opts.region, opts.region_year, opts.k
    ),
    "publisher_sales_trend": lambda df, opts: publisher_trend(df, opts.publisher),
    "title_release_years": lambda df, opts: title_years(df, opts.title),
    "releases_per_year": lambda df, opts: releases_per_year(df),
}
SUPPLIED_RANK_REPORTS = tuple(_TYPED_REPORT_BUILDERS)
REPORT_NAMES = (*_TYPED_REPORT_BUILDERS, *_LEADERBOARDS, *_REPAIRED_REPORT_BUILDERS)


def build_standard_reports(
    typed: DataFrame,
    options: ReportOptions = DEFAULTS,
    names: Collection[str] = REPORT_NAMES,
) -> dict[str, DataFrame]:
    """Build the named reports (all fifteen by default), each with its own schema. The leaderboards share one scan."""
    sales = repair_year_and_total(typed)
    dimensions = [
        dimension for name, (dimension, _) in _LEADERBOARDS.items() if name in names
    ]
    leaderboards = (
        _build_leaderboards(
            _materialize_top_totals(sales, dimensions, options.k), options.k
        )
        if dimensions
        else {}
    )

    def build_report(name: str) -> DataFrame:
        if name in _TYPED_REPORT_BUILDERS:
            return _TYPED_REPORT_BUILDERS[name](typed, options)
        return (
            leaderboards[name]
            if name in leaderboards
            else _REPAIRED_REPORT_BUILDERS[name](sales, options)
        )

    return {name: build_report(name) for name in names}


def build_curated_reports(
    curated: CurationResult, options: ReportOptions = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the thirteen reports on cleaned rows, reusing the ranks and totals materialized in ``curated``."""
    rows, k = curated.rows, options.k
    ranked = rows.select(*_RANKED_COLUMNS)
    recent = ranked.filter(since_year(F.col("year"), options.since_year))
    released_titles = rows.filter(in_year(F.col("year"), options.release_year)).select(
        "name", "year", "game_total_sales"
    )
    optimized_reports = {
        "top_ranked_releases": top_k(
            ranked.filter(F.col("rank") <= k), ascending("rank"), k
        ),
        "top_ranked_since_year": top_k(recent, ascending("rank"), k),
        "top_titles_released_in_year": top_k(
            released_titles.distinct(), descending_by("game_total_sales", "name"), k
        ),
    }
    return _build_leaderboards(curated.totals, k) | {
        name: (
            optimized_reports[name]
            if name in optimized_reports
            else build_report(rows, options)
        )
        for name, build_report in _REPAIRED_REPORT_BUILDERS.items()
    }


def _materialize_top_totals(
    sales: DataFrame, dimensions: list[str], k: int
) -> dict[str, DataFrame]:
    """Materialize one table per dimension with its leaderboard labels and their curated totals."""
    total = F.when(F.isnotnull("label"), group_total(REGIONS)).alias("total")
    totals = (
        unpivot_dimensions(sales, dimensions, REGIONS)
        .groupBy("dimension", "label")
        .agg(total)
    )
    # Put each genre in its own ranking group so that the top-k filter keeps all genres.
    totals = totals.withColumn(
        "league", F.when(F.col("dimension") == "genre", F.col("label"))
    )
    top_totals = top_k_per_group(
        totals,
        ["dimension", "league"],
        descending_by("total", "label"),
        max(k, 1),
        "place",
    )
    return {
        dimension: table.withColumnsRenamed(
            {"label": dimension, "total": GROUP_TOTAL_COLUMNS[dimension]}
        )
        for dimension, table in materialize_each(
            top_totals, "leaders", "dimension", dimensions
        ).items()
    }


def _build_leaderboards(
    totals: Mapping[str, DataFrame], k: int
) -> dict[str, DataFrame]:
    def build_leaderboard(dimension: str, out: str) -> DataFrame:
        label_totals = totals[dimension].select(
            dimension, F.col(GROUP_TOTAL_COLUMNS[dimension]).alias(out)
        )
        return top_k(
            label_totals,
            descending_by(out, dimension),
            None if dimension == "genre" else k,
        )

    return {
        name: build_leaderboard(dimension, out)
        for name, (dimension, out) in _LEADERBOARDS.items()
        if dimension in totals
    }


def to_report_overview(report: DataFrame) -> DataFrame:
    """Project any standard report onto the common schema: ``label``, ``year``, ``rank`` and ``value``."""
    dtypes = dict(report.dtypes)
    string_columns = [name for name, dtype in dtypes.items() if dtype == "string"]
    numeric_columns = [
        name for name, dtype in dtypes.items() if dtype not in ("string", "date")
    ]
    column_mapping = {
        ("label", "string"): next(iter(string_columns), None),
        ("year", "date"): "year",
        ("rank", "bigint"): "rank",
        ("value", "double"): (
            "global_sales"
            if "global_sales" in dtypes
            else next(iter(numeric_columns), None)
        ),
    }
    return report.select(
        *(
            (F.col(source_col) if source_col in dtypes else F.lit(None))
            .cast(dtype)
            .alias(output_col)
            for (output_col, dtype), source_col in column_mapping.items()
        )
    )
