"""The standard reports and their charts in DuckDB SQL, which sorts nulls last in both directions."""

from playtally.queries.inputs_sql import (
    ALL_COLUMNS,
    GROUP_TOTAL,
    select_with_doubles,
    over,
)
from playtally.schema import MEASURES


def _top_by_supplied_rank_sql(condition: str) -> str:
    top_rows_sql = f"SELECT * FROM typed WHERE {condition} ORDER BY rank IS NOT NULL, {ALL_COLUMNS} LIMIT 10"
    return f"SELECT {select_with_doubles(*MEASURES)} FROM ({top_rows_sql})"


def _leaderboard_sql(group_col: str, total_col: str, limit: str = "LIMIT 10") -> str:
    return f"""
    SELECT {group_col}, if({group_col} IS NULL, NULL, {GROUP_TOTAL})::DOUBLE AS {total_col}
    FROM sales GROUP BY 1 ORDER BY 2 DESC, 1 {limit}
    """


def _top_by_recomputed_rank_sql(condition: str) -> str:
    return f"""
    SELECT place AS rank, name, platform, global_sales::DOUBLE AS global_sales, year
    FROM (SELECT *, row_number() OVER (ORDER BY global_sales DESC, rank, name, platform, year) AS place FROM sales)
    WHERE {condition} ORDER BY place LIMIT 10
    """


# Query body for each report; `over` supplies the input rows.
REPORTS = {
    "top_by_supplied_rank": _top_by_supplied_rank_sql("true"),
    "top_action_by_supplied_rank": _top_by_supplied_rank_sql(
        "contains(genre, 'Action')"
    ),
    "top_titles_all_time": _leaderboard_sql("name", "total_sales"),
    "genre_leaderboard": _leaderboard_sql("genre", "total_sales", limit=""),
    "top_platforms": _leaderboard_sql("platform", "platform_total_sales"),
    "top_publishers": _leaderboard_sql("publisher", "publisher_total_sales"),
    "top_ranked_releases": _top_by_recomputed_rank_sql("true"),
    "top_ranked_since_year": _top_by_recomputed_rank_sql("year(year) >= 2010"),
    "top_releases_on_platform": """
        SELECT name, platform, global_sales::DOUBLE AS global_sales
        FROM sales WHERE platform = 'PS4' ORDER BY 3 DESC, 1 LIMIT 10
    """,
    "top_titles_released_in_year": f"""
        SELECT DISTINCT name, year, total::DOUBLE AS game_total_sales
        FROM sales LEFT JOIN (SELECT name, {GROUP_TOTAL} AS total FROM sales GROUP BY name) USING (name)
        WHERE year(year) = 2001 ORDER BY 3 DESC, 1 LIMIT 10
    """,
    "top_titles_in_genre_year": """
        SELECT name, sum(global_sales)::DOUBLE AS total_sales
        FROM sales WHERE genre = 'Action' AND year(year) = 2010 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
    """,
    "top_titles_in_region_year": """
        SELECT name, sum(eu_sales)::DOUBLE AS total_eu_sales
        FROM sales WHERE year(year) = 2012 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
    """,
    "publisher_sales_trend": """
        SELECT year, publisher, sum(global_sales)::DOUBLE AS total_sales
        FROM sales GROUP BY 1, 2 HAVING publisher = 'Activision' ORDER BY 1 DESC
    """,
    "title_release_years": "SELECT name, year FROM sales WHERE name = 'Just Cause 2'",
    "releases_per_year": """
        SELECT year, count(DISTINCT name) AS games_released FROM sales GROUP BY 1 ORDER BY 1 DESC
    """,
}

TOP_BY_SUPPLIED_RANK = over(REPORTS["top_by_supplied_rank"])
TOP_ACTION_BY_SUPPLIED_RANK = over(REPORTS["top_action_by_supplied_rank"])
TOP_TITLES_ALL_TIME = over(REPORTS["top_titles_all_time"])
GENRE_LEADERBOARD = over(REPORTS["genre_leaderboard"])
TOP_PLATFORMS = over(REPORTS["top_platforms"])
TOP_PUBLISHERS = over(REPORTS["top_publishers"])
TOP_RANKED_RELEASES = over(REPORTS["top_ranked_releases"])
TOP_RANKED_SINCE_YEAR = over(REPORTS["top_ranked_since_year"])
TOP_RELEASES_ON_PLATFORM = over(REPORTS["top_releases_on_platform"])
TOP_TITLES_RELEASED_IN_YEAR = over(REPORTS["top_titles_released_in_year"])
TOP_TITLES_IN_GENRE_YEAR = over(REPORTS["top_titles_in_genre_year"])
TOP_TITLES_IN_REGION_YEAR = over(REPORTS["top_titles_in_region_year"])
PUBLISHER_SALES_TREND = over(REPORTS["publisher_sales_trend"])
TITLE_RELEASE_YEARS = over(REPORTS["title_release_years"])
RELEASES_PER_YEAR = over(REPORTS["releases_per_year"])


def union_reports(**columns_by_report: str) -> str:
    """Build a UNION ALL of the selected report columns, with the report name as the first column."""
    return " UNION ALL ".join(
        f"SELECT '{name}', {columns} FROM ({REPORTS[name]})"
        for name, columns in columns_by_report.items()
    )


_BARS = union_reports(
    top_titles_all_time="*",
    genre_leaderboard="*",
    top_titles_in_genre_year="*",
    top_titles_in_region_year="*",
)
BAR_CHARTS = f"""
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY value DESC, label)::INTEGER AS position, label, value
FROM ({_BARS}) bars(chart, label, value)
"""
BAR_CHART_SERIES = over(BAR_CHARTS)

_RANKED_BARS = union_reports(
    top_ranked_releases="name, platform, rank",
    top_ranked_since_year="name, platform, rank",
)
RANKED_BAR_CHARTS = f"""
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY rank)::INTEGER AS position, name, platform, rank,
       if(chart = 'top_ranked_releases',
          CASE platform WHEN 'Wii' THEN 'blue' WHEN 'NES' THEN 'green' WHEN 'Gameboy' THEN 'red'
               WHEN 'DS' THEN 'purple' WHEN 'Mobile' THEN 'orange' WHEN 'Switch' THEN 'yellow' END,
          CASE platform WHEN 'PS3' THEN 'blue' WHEN 'X360' THEN 'green' WHEN 'PS4' THEN 'red'
               WHEN 'DS' THEN 'purple' WHEN '3DS' THEN 'orange' END) AS color
FROM ({_RANKED_BARS}) bars(chart, name, platform, rank)
"""
RANKED_BARS_WITH_COLORS = over(RANKED_BAR_CHARTS)

_SLICES = union_reports(
    top_platforms="*",
    top_publishers="*",
    top_releases_on_platform="name, global_sales",
    top_titles_released_in_year="name, game_total_sales",
)
PIE_CHARTS = f"""
SELECT chart, label, merged::DOUBLE AS value, merged / nullif(sum(merged) OVER (PARTITION BY chart), 0) AS share
FROM (
    SELECT chart, label, sum(figure::DECIMAL(30, 2)) AS merged
    FROM ({_SLICES}) slices(chart, label, figure) GROUP BY chart, label
)
"""
PIE_CHART_SHARES = over(PIE_CHARTS)

_POINTS = union_reports(
    publisher_sales_trend="year, total_sales", releases_per_year="year, games_released"
)
LINE_CHARTS = f"""
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY year)::INTEGER AS position, year, value
FROM ({_POINTS}) points(chart, year, value) WHERE year IS NOT NULL
"""
LINE_CHART_SERIES = over(LINE_CHARTS)

PLATFORM_COLOR_LOOKUP = """
SELECT name, sales.platform, color, palette.platform IS NOT NULL AS mapped
FROM game_sales_raw sales LEFT JOIN platform_colors palette ON sales.platform = palette.platform
"""
