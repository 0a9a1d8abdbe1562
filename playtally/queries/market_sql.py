"""DuckDB reference SQL for market-wide totals, shares, rankings and trends."""

from playtally.queries.inputs_sql import (
    GROUP_TOTAL,
    ROW_TOTAL,
    curated,
    over,
    union_per_dimension,
)
from playtally.schema import MEASURES

_SUMS = ", ".join(f"sum({measure})::DOUBLE AS total_{measure}" for measure in MEASURES)
_REGION_TOTALS = f"count(*) AS row_count, {_SUMS}, {GROUP_TOTAL}::DOUBLE AS total_sales"

TITLE_REGION_TOTALS = over(f"SELECT name, {_REGION_TOTALS} FROM sales GROUP BY name")

DIMENSION_REGION_TOTALS = over(
    union_per_dimension(
        f"SELECT '$dimension' AS dimension, $dimension AS label, {_REGION_TOTALS} FROM sales GROUP BY $dimension",
        ("publisher", "platform", "genre"),
    )
)


def _top_per_group_sql(partition_by: str, measure_alias: str, source_sql: str) -> str:
    return over(f"""
    SELECT {partition_by}, row_number() OVER (PARTITION BY {partition_by} ORDER BY figure DESC, name)::INTEGER AS position,
           name, figure::DOUBLE AS {measure_alias}
    FROM ({source_sql}) QUALIFY position <= 10
    """)


TOP_RELEASES_EVERY_PLATFORM = _top_per_group_sql(
    "platform",
    "global_sales",
    "SELECT platform, name, global_sales AS figure FROM sales WHERE platform IS NOT NULL",
)

TOP_TITLES_EVERY_GENRE_YEAR = _top_per_group_sql(
    "genre, year",
    "total_sales",
    """
    SELECT genre, year, name, sum(global_sales) AS figure
    FROM sales WHERE genre IS NOT NULL AND year IS NOT NULL GROUP BY genre, year, name
    """,
)

TOP_TITLES_EVERY_REGION_YEAR = _top_per_group_sql(
    "region, year",
    "region_sales",
    union_per_dimension(
        """
        SELECT '$dimension' AS region, year, name, sum($dimension_sales) AS figure
        FROM sales WHERE year IS NOT NULL GROUP BY year, name
        """,
        ("na", "eu", "jp", "other"),
    ),
)

TOP_TITLES_EVERY_RELEASE_YEAR = _top_per_group_sql(
    "year",
    "game_total_sales",
    f"""
    SELECT DISTINCT year, name, figure
    FROM sales JOIN (SELECT name, {GROUP_TOTAL} AS figure FROM sales GROUP BY name) USING (name)
    WHERE year IS NOT NULL
    """,
)

PLATFORM_SHARE_BY_YEAR = over("""
SELECT year, platform, total::DOUBLE AS total_sales,
       total / nullif(sum(total) OVER (PARTITION BY year), 0) AS share,
       if(total IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY total DESC)) AS place
FROM (
    SELECT year, platform, sum(global_sales) AS total
    FROM sales WHERE year IS NOT NULL AND platform IS NOT NULL GROUP BY year, platform
)
""")

DECEMBER_RELEASE_TOTALS = over(f"""
SELECT printf('%04d', year(year)) AS year, count(*) AS row_count, sum({ROW_TOTAL})::DOUBLE AS total_sales
FROM typed WHERE month(year) = 12 GROUP BY 1
""")

SALES_CUBE = over("""
SELECT grouping(year, platform, genre)::INTEGER AS level, year, platform, genre, count(*) AS row_count,
       count(DISTINCT name) AS title_count, sum(global_sales)::DOUBLE AS total_sales
FROM sales GROUP BY CUBE (year, platform, genre)
""")

RELEASE_SHARE_OF_TOTALS = f"""
SELECT name, platform, genre, publisher, global_sales,
       global_sales / nullif(game_total_sales, 0) AS title_share,
       global_sales / nullif(publisher_total_sales, 0) AS publisher_share,
       global_sales / nullif(platform_total_sales, 0) AS platform_share,
       global_sales / nullif(genre_total_sales, 0) AS genre_share
FROM ({curated()})
"""

TITLE_CUMULATIVE_SHARE = over(f"""
SELECT row_number() OVER best_first AS position, name, total::DOUBLE AS total_sales,
       (sum(total) OVER best_first)::DOUBLE AS cumulative_sales,
       sum(total) OVER best_first / sum(total) OVER () AS cumulative_share
FROM (SELECT name, {GROUP_TOTAL} AS total FROM sales WHERE name IS NOT NULL GROUP BY name HAVING total > 0)
WINDOW best_first AS (ORDER BY total DESC, name)
""")

PLATFORM_TITLE_OVERLAP = """
WITH releases AS (
    SELECT name, platform, count(*) OVER (PARTITION BY platform) AS titles
    FROM (SELECT DISTINCT name, platform FROM game_sales_raw WHERE name IS NOT NULL AND platform IS NOT NULL)
)
SELECT a.platform AS platform_a, b.platform AS platform_b, a.titles AS titles_a, b.titles AS titles_b,
       count(*) AS shared_titles, count(*) / (a.titles + b.titles - count(*)) AS overlap
FROM releases a JOIN releases b ON a.name = b.name AND a.platform < b.platform
GROUP BY 1, 2, 3, 4
"""

_YEARLY_SALES = """
SELECT publisher, year, sum(global_sales) AS total
FROM sales WHERE publisher IS NOT NULL AND year IS NOT NULL GROUP BY publisher, year
"""

PUBLISHER_YEARLY_GROWTH = over(f"""
WITH yearly AS ({_YEARLY_SALES})
SELECT y.publisher, y.year, y.total::DOUBLE AS total_sales, p.total::DOUBLE AS previous_sales,
       CASE WHEN p.total > 0 THEN (y.total - p.total) / p.total END AS growth,
       (sum(y.total) OVER (PARTITION BY y.publisher ORDER BY y.year))::DOUBLE AS running_sales
FROM yearly y LEFT JOIN yearly p ON y.publisher = p.publisher AND year(p.year) = year(y.year) - 1
""")

PUBLISHER_SCORECARD = over("""
WITH best AS (
    SELECT publisher, name AS title FROM sales WHERE name IS NOT NULL AND global_sales IS NOT NULL
    GROUP BY publisher, name
    QUALIFY row_number() OVER (PARTITION BY publisher ORDER BY sum(global_sales) DESC, name) = 1
)
SELECT publisher, count(DISTINCT name) AS title_count, count(DISTINCT platform) AS platform_count,
       min(year) AS first_year, max(year) AS last_year, sum(global_sales)::DOUBLE AS total_sales,
       median(global_sales::DOUBLE) AS median_sales, min(title) AS best_title
FROM sales LEFT JOIN best USING (publisher) WHERE publisher IS NOT NULL GROUP BY publisher
""")

PUBLISHER_TREND_FORECAST = over(f"""
SELECT publisher, count(*) AS year_count,
       (count(*) * sum(x * total) - sum(x) * sum(total)) / (count(*) * sum(x * x) - sum(x) * sum(x)) AS slope,
       (max(x) + 1)::INTEGER AS forecast_year, avg(total) + slope * (max(x) + 1 - avg(x)) AS forecast_sales
FROM (SELECT *, year(year) AS x FROM ({_YEARLY_SALES}) WHERE total IS NOT NULL)
GROUP BY publisher HAVING count(*) >= 3
""")
