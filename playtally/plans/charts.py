"""Build the data for the twelve standard charts from finished ``reports``. Each chart is named after its report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.labels import lookup
from playtally.operators.joins import left_join
from playtally.operators.ordering import ascending, descending_by
from playtally.operators.reshaping import union_tables
from playtally.operators.series import bar_series, line_series, share_of_total

Reports = Mapping[str, DataFrame]

# Platform colours for the two charts of top-ranked releases.
RANKED_BAR_COLORS = {
    "top_ranked_releases": {
        "Wii": "blue",
        "NES": "green",
        "Gameboy": "red",
        "DS": "purple",
        "Mobile": "orange",
        "Switch": "yellow",
    },
    "top_ranked_since_year": {
        "PS3": "blue",
        "X360": "green",
        "PS4": "red",
        "DS": "purple",
        "3DS": "orange",
    },
}

# In each of these reports, the first column is the dimension and the last is the measure.
BAR_CHART_REPORTS = (
    "top_titles_all_time",
    "genre_leaderboard",
    "top_titles_in_genre_year",
    "top_titles_in_region_year",
)
PIE_CHART_REPORTS = (
    "top_platforms",
    "top_publishers",
    "top_releases_on_platform",
    "top_titles_released_in_year",
)
LINE_CHART_REPORTS = ("publisher_sales_trend", "releases_per_year")

_OVERVIEW_COLUMNS = {
    "chart": "string",
    "position": "int",
    "label": "string",
    "year": "date",
    "platform": "string",
    "value": "double",
    "share": "double",
    "color": "string",
}


def sales_bars(reports: Reports) -> DataFrame:
    """Return ``chart``, ``position``, ``label`` and ``value`` for the four bar charts, highest value first."""
    charts = {
        name: bar_series(
            reports[name].toDF("label", "value"), descending_by("value", "label")
        )
        for name in BAR_CHART_REPORTS
    }
    return union_tables(charts, "chart")


def ranked_bars(
    reports: Reports, colors: Mapping[str, Mapping[str, str]] = RANKED_BAR_COLORS
) -> DataFrame:
    """Return the data for the two bar charts of all-time release ranks, coloured by platform."""
    charts = {
        name: bar_series(
            reports[name].select("name", "platform", "rank"), ascending("rank")
        ).withColumn("color", lookup(F.col("platform"), palette))
        for name, palette in colors.items()
    }
    return union_tables(charts, "chart")


def pie_slices(reports: Reports) -> DataFrame:
    """Return ``chart``, ``label``, ``value`` and ``share`` for the four pie charts."""
    charts = {
        name: share_of_total(
            reports[name], reports[name].columns[0], reports[name].columns[-1]
        )
        for name in PIE_CHART_REPORTS
    }
    return union_tables(charts, "chart")


def yearly_lines(reports: Reports) -> DataFrame:
    """Return ``chart``, ``position``, ``year`` and ``value`` for the two line charts."""
    charts = {
        name: line_series(reports[name], "year", reports[name].columns[-1])
        for name in LINE_CHART_REPORTS
    }
    return union_tables(charts, "chart")


CHART_BUILDERS = {
    "bar": sales_bars,
    "ranked_bar": ranked_bars,
    "pie": pie_slices,
    "line": yearly_lines,
}


def to_chart_overview(chart_df: DataFrame) -> DataFrame:
    """Conform any chart table to the overview schema, mapping ``name`` to ``label`` and ``rank`` to ``value``."""
    chart_df = chart_df.withColumnsRenamed({"name": "label", "rank": "value"})
    existing_cols = {name: F.col(name) for name in chart_df.columns}
    columns = (
        existing_cols.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in _OVERVIEW_COLUMNS.items()
    )
    return chart_df.select(*columns)


def add_platform_colors(df: DataFrame, palette_df: DataFrame) -> DataFrame:
    """Add each row's platform ``color`` and a ``mapped`` flag indicating whether the platform is in the palette."""
    lookup_df = palette_df.select("platform", "color", F.lit(True).alias("mapped"))
    return left_join(df, lookup_df, ["platform"]).withColumn(
        "mapped", F.isnotnull("mapped")
    )
