"""Top-k reports computed for every platform, genre, region and year at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.measures import group_total
from playtally.functions.predicates import all_not_null
from playtally.operators.ordering import descending_by
from playtally.operators.top import top_k_per_group
from playtally.operators.totals import sum_by
from playtally.plans.reports import DEFAULT_TOP_K
from playtally.schema import REGIONS


def top_releases_by_platform(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` rows by global sales for each platform."""
    return _rank_within_groups(
        sales.filter(all_not_null("platform")), ["platform"], "global_sales", k
    )


def top_titles_by_genre_and_year(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` titles by sales within each genre and release year."""
    group_keys = ["genre", "year"]
    titles = sum_by(
        sales.filter(all_not_null(*group_keys)),
        [*group_keys, "name"],
        {"global_sales": "total_sales"},
    )
    return _rank_within_groups(titles, group_keys, "total_sales", k)


def top_titles_by_region_and_year(
    sales: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` titles by sales within each region and release year."""
    region_codes = {region: region.removesuffix("_sales") for region in REGIONS}
    titles = sum_by(sales.filter(all_not_null("year")), ["year", "name"], region_codes)
    unpivoted = titles.unpivot(
        ["year", "name"], list(region_codes.values()), "region", "region_sales"
    )
    return _rank_within_groups(unpivoted, ["region", "year"], "region_sales", k)


def top_titles_by_release_year(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` titles with a release in each year, ranked by all-time sales."""
    # The collected set is bounded by the number of distinct years, regardless of a title's row count.
    titles = (
        sales.filter(all_not_null("name"))
        .groupBy("name")
        .agg(
            F.collect_set("year").alias("years"),
            group_total(REGIONS).alias("game_total_sales"),
        )
    )
    return _rank_within_groups(
        titles.withColumn("year", F.explode("years")), ["year"], "game_total_sales", k
    )


def _rank_within_groups(
    df: DataFrame, group_keys: list[str], measure: str, k: int
) -> DataFrame:
    ranked = top_k_per_group(
        df.select(*group_keys, "name", measure),
        group_keys,
        descending_by(measure, "name"),
        k,
        "position",
    )
    return ranked.select(*group_keys, "position", "name", measure)
