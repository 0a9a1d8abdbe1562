"""Queries for market-wide totals, shares, rankings and trends."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans import market, publishers, rankings
from playtally.queries.inputs import read_repaired_sales, typed_sales
from playtally.sources.dataset import landed_sales


def title_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regional and total sales by title."""
    return cast_decimals_to_double(
        market.region_totals(read_repaired_sales(spark, data_dir), ["name"])
    )


def dimension_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regional and total sales separately by publisher, platform and genre."""
    dimensions = ("publisher", "platform", "genre")
    return cast_decimals_to_double(
        market.region_totals_by_dimension(
            read_repaired_sales(spark, data_dir), dimensions
        )
    )


def top_releases_every_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling releases per platform."""
    return cast_decimals_to_double(
        rankings.top_releases_by_platform(read_repaired_sales(spark, data_dir))
    )


def top_titles_every_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling titles per genre and release year."""
    return cast_decimals_to_double(
        rankings.top_titles_by_genre_and_year(read_repaired_sales(spark, data_dir))
    )


def top_titles_every_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling titles per region and release year."""
    return cast_decimals_to_double(
        rankings.top_titles_by_region_and_year(read_repaired_sales(spark, data_dir))
    )


def top_titles_every_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by all-time sales for each release year."""
    return cast_decimals_to_double(
        rankings.top_titles_by_release_year(read_repaired_sales(spark, data_dir))
    )


def platform_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's market share and sales rank per release year."""
    return cast_decimals_to_double(
        market.platform_shares(read_repaired_sales(spark, data_dir))
    )


def december_release_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total sales of December releases by year."""
    return cast_decimals_to_double(
        market.totals_by_date_text(typed_sales(spark, data_dir), "-12-")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of row counts, title counts and sales over release year, platform and genre."""
    return cast_decimals_to_double(
        market.sales_cube(read_repaired_sales(spark, data_dir))
    )


def release_share_of_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's share of its title, publisher, platform and genre sales totals."""
    return cast_decimals_to_double(
        market.release_shares(read_repaired_sales(spark, data_dir))
    )


def title_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by sales and compute their cumulative market share."""
    return cast_decimals_to_double(
        market.cumulative_title_shares(read_repaired_sales(spark, data_dir))
    )


def platform_title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles shared by each pair of platforms."""
    return market.platform_overlap(landed_sales(spark, data_dir))


def publisher_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's sales by release year, with year-over-year growth and a running total."""
    return cast_decimals_to_double(
        publishers.yearly_growth(read_repaired_sales(spark, data_dir))
    )


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's catalog size, active years, total and median sales, and best-selling title."""
    return cast_decimals_to_double(
        publishers.build_scorecard(read_repaired_sales(spark, data_dir))
    )


def publisher_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each publisher's yearly sales and forecast one year ahead."""
    return publishers.trend_forecast(read_repaired_sales(spark, data_dir))
