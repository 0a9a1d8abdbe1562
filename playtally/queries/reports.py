"""The fifteen standard reports and their charts, with the default options."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans import charts, reports
from playtally.plans.reports import DEFAULTS
from playtally.queries.inputs import (
    read_repaired_sales,
    read_repaired_sales_prefiltered,
    typed_sales,
)
from playtally.schema import GROUP_TOTAL_COLUMNS, RELEASE_KEY
from playtally.sources.dataset import landed_sales, read_platform_palette


def top_by_supplied_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by source rank."""
    return cast_decimals_to_double(
        reports.top_by_source_rank(typed_sales(spark, data_dir))
    )


def top_action_by_supplied_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by source rank among genres containing "Action"."""
    return cast_decimals_to_double(
        reports.top_by_source_rank(
            typed_sales(spark, data_dir), genre_contains=DEFAULTS.genre
        )
    )


def top_titles_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling titles across all platforms and years."""
    return cast_decimals_to_double(
        reports.leaderboard(typed_sales(spark, data_dir), "name")
    )


def genre_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all genres ordered by all-time sales."""
    return cast_decimals_to_double(
        reports.leaderboard(typed_sales(spark, data_dir), "genre", k=None)
    )


def top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten platforms by all-time sales."""
    sales = typed_sales(spark, data_dir)
    return cast_decimals_to_double(
        reports.leaderboard(sales, "platform", out=GROUP_TOTAL_COLUMNS["platform"])
    )


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten publishers by all-time sales."""
    sales = typed_sales(spark, data_dir)
    return cast_decimals_to_double(
        reports.leaderboard(sales, "publisher", out=GROUP_TOTAL_COLUMNS["publisher"])
    )


def top_ranked_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling releases with their recomputed ranks."""
    return cast_decimals_to_double(
        reports.top_ranked(read_repaired_sales(spark, data_dir))
    )


def top_ranked_since_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling releases from 2010 onward with their all-time ranks."""
    return cast_decimals_to_double(
        reports.top_ranked(
            read_repaired_sales(spark, data_dir), since=DEFAULTS.since_year
        )
    )


def top_releases_on_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling PS4 releases."""
    return cast_decimals_to_double(
        reports.top_on_platform(read_repaired_sales(spark, data_dir), DEFAULTS.platform)
    )


def top_titles_released_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by all-time sales among those with a 2001 release."""
    return cast_decimals_to_double(
        reports.top_titles_released(
            read_repaired_sales(spark, data_dir), DEFAULTS.release_year
        )
    )


def top_titles_in_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling titles among 2010 Action releases."""
    sales = read_repaired_sales_prefiltered(spark, data_dir, DEFAULTS.genre_year)
    return cast_decimals_to_double(
        reports.top_in_genre_year(sales, DEFAULTS.genre, DEFAULTS.genre_year)
    )


def top_titles_in_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by European sales among 2012 releases."""
    sales = read_repaired_sales_prefiltered(spark, data_dir, DEFAULTS.region_year)
    return cast_decimals_to_double(
        reports.top_in_region_year(sales, DEFAULTS.region, DEFAULTS.region_year)
    )


def publisher_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Activision's sales by release year."""
    return cast_decimals_to_double(
        reports.publisher_trend(
            read_repaired_sales(spark, data_dir), DEFAULTS.publisher
        )
    )


def title_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year of each "Just Cause 2" row."""
    return reports.title_years(read_repaired_sales(spark, data_dir), DEFAULTS.title)


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct titles released in each year."""
    return reports.releases_per_year(read_repaired_sales(spark, data_dir))


def bar_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data series for the four sales bar charts."""
    return cast_decimals_to_double(
        charts.sales_bars(
            reports.build_standard_reports(
                typed_sales(spark, data_dir), names=charts.BAR_CHART_REPORTS
            )
        )
    )


def ranked_bars_with_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data series for the two ranking bar charts, coloured by platform."""
    return charts.ranked_bars(
        reports.build_standard_reports(
            typed_sales(spark, data_dir), names=charts.RANKED_BAR_COLORS
        )
    )


def pie_chart_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slices of the four pie charts, each as a share of its chart's top-ten total."""
    return cast_decimals_to_double(
        charts.pie_slices(
            reports.build_standard_reports(
                typed_sales(spark, data_dir), names=charts.PIE_CHART_REPORTS
            )
        )
    )


def line_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data series for the two yearly line charts."""
    return charts.yearly_lines(
        reports.build_standard_reports(
            typed_sales(spark, data_dir), names=charts.LINE_CHART_REPORTS
        )
    )


def platform_color_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's name and platform with its colour from the platform palette."""
    releases = landed_sales(spark, data_dir).select(*RELEASE_KEY)
    return charts.add_platform_colors(releases, read_platform_palette(spark, data_dir))
