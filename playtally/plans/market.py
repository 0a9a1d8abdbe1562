"""Sales breakdowns by title, platform, genre and year. ``sales`` is the cleaned sales DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.measures import group_total, ratio, row_sum
from playtally.functions.predicates import all_not_null
from playtally.functions.years import date_contains, format_year
from playtally.operators.ordering import descending_by
from playtally.operators.overlap import category_overlap
from playtally.operators.ranking import running_total
from playtally.operators.reshaping import expand_grouping_sets, unpivot_dimensions
from playtally.operators.totals import add_group_totals, sum_by, group_total_by
from playtally.schema import LABELS, MEASURES, REGIONS
from playtally.sources.sizing import estimate_num_partitions

_CUBE_ENTRIES_PER_TASK = 500_000
_SHARE_COLUMNS = {
    "name": "title_share",
    "publisher": "publisher_share",
    "platform": "platform_share",
    "genre": "genre_share",
}


def region_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, regional sums, global sum and ``total_sales`` per key, including null keys.

    ``total_sales`` adds the regional sums, so unlike ``total_global_sales`` it includes incomplete rows.
    """
    return sales.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(F.sum(measure).alias(f"total_{measure}") for measure in MEASURES),
        group_total(REGIONS).alias("total_sales"),
    )


def region_totals_by_dimension(
    sales: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute `region_totals` for every label of the given dimensions in a single scan."""
    return region_totals(
        unpivot_dimensions(sales, dimensions, MEASURES), ["dimension", "label"]
    )


def yearly_totals(sales: DataFrame) -> DataFrame:
    """Return the row count and total sales per release year, including the null year."""
    return sales.groupBy("year").agg(
        F.count("*").alias("row_count"), F.sum("global_sales").alias("total_sales")
    )


def totals_by_date_text(typed: DataFrame, text: str) -> DataFrame:
    """Return row counts and sales by four-digit year where the full release date contains ``text``, e.g. ``-12-``."""
    releases = typed.filter(date_contains(F.col("year"), text))
    return yearly_totals(
        releases.withColumns(
            {"year": format_year(F.col("year")), "global_sales": row_sum(REGIONS)}
        )
    )


def platform_shares(sales: DataFrame) -> DataFrame:
    """Return sales by release year and platform, with the market ``share`` and rank (``place``) within each year."""
    keys = ["year", "platform"]
    totals = sum_by(
        sales.filter(all_not_null(*keys)), keys, {"global_sales": "total_sales"}
    )
    year_window = Window.partitionBy("year")
    total = F.col("total_sales")
    rank = F.when(
        F.isnotnull(total), F.rank().over(year_window.orderBy(total.desc()))
    ).cast("bigint")
    return totals.withColumns(
        {"share": ratio(total, F.sum(total).over(year_window)), "place": rank}
    )


def sales_cube(
    sales: DataFrame, dimensions: Sequence[str] = ("year", "platform", "genre")
) -> DataFrame:
    """Return the row count, distinct title count and total sales for every grouping set of the dimensions.

    A plain ``cube`` with a distinct count would shuffle every row once per grouping set. Here rows are expanded
    only after the shuffle. As in SQL, an empty table still produces a grand total row, with counts of 0.
    """
    cells = sales.groupBy(*dimensions).agg(
        F.count("*").alias("rows"), F.sum("global_sales").alias("sales")
    )
    # Partitioning by title colocates its few distinct cells, so each grouping set deduplicates without a shuffle.
    # Spark would size the partitions for the unexpanded cells, but a task holds each cell once per grouping set.
    num_partitions = estimate_num_partitions(
        sales.sparkSession, sales.count() * 2 ** len(dimensions), _CUBE_ENTRIES_PER_TASK
    )
    titles = (
        sales.select("name", *dimensions).distinct().repartition(num_partitions, "name")
    )
    grand_total = sales.sparkSession.range(1).selectExpr(
        f"{2 ** len(dimensions) - 1} AS level", "0 AS rows"
    )
    return (
        expand_grouping_sets(titles, dimensions)
        .distinct()
        .unionByName(expand_grouping_sets(cells, dimensions), allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("name").alias("title_count"),
            F.sum("sales").alias("total_sales"),
        )
    )


def release_shares(sales: DataFrame) -> DataFrame:
    """Return each row's share of the total sales of its title, publisher, platform and genre."""
    totals = add_group_totals(sales.select(*LABELS, *MEASURES), _SHARE_COLUMNS, REGIONS)
    shares = (
        ratio(F.col("global_sales"), F.col(column)).alias(column)
        for column in _SHARE_COLUMNS.values()
    )
    return totals.select(*LABELS, "global_sales", *shares)


def cumulative_title_shares(sales: DataFrame) -> DataFrame:
    """Rank titles with positive sales in descending order and compute their cumulative market share."""
    titles = group_total_by(sales, "name", REGIONS, "total_sales").filter(
        F.col("total_sales") > 0
    )
    sort_keys = descending_by("total_sales", "name")
    ranked = running_total(
        titles, sort_keys, "total_sales", "position", "cumulative_sales", "market"
    )
    share = ratio(F.col("cumulative_sales"), F.col("market")).alias("cumulative_share")
    return ranked.select("position", "name", "total_sales", "cumulative_sales", share)


def platform_overlap(rows: DataFrame) -> DataFrame:
    """Return the shared title count and Jaccard similarity (``overlap``) for each pair of platforms."""
    pairs = category_overlap(rows, "name", "platform")
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return pairs.withColumn("overlap", jaccard).toDF(
        "platform_a", "platform_b", "titles_a", "titles_b", "shared_titles", "overlap"
    )
