"""DuckDB reference SQL for the ingestion queries."""

from playtally.queries.inputs_sql import (
    DELIVERED_LINES,
    DELIVERED_ROWS,
    GROUP_TOTAL,
    PARSE_EXPRESSIONS,
    curated,
    as_csv_export,
    over,
)
from playtally.queries.reports_sql import (
    BAR_CHARTS,
    LINE_CHARTS,
    PIE_CHARTS,
    RANKED_BAR_CHARTS,
    union_reports,
)
from playtally.schema import COLUMNS

SALES_ETL_CSV_TO_CSV = as_csv_export(curated(DELIVERED_ROWS))

_OVERVIEW = union_reports(
    top_by_supplied_rank="name, year, rank::BIGINT, global_sales",
    top_action_by_supplied_rank="name, year, rank, global_sales",
    top_titles_all_time="name, NULL, NULL, total_sales",
    genre_leaderboard="genre, NULL, NULL, total_sales",
    top_platforms="platform, NULL, NULL, platform_total_sales",
    top_publishers="publisher, NULL, NULL, publisher_total_sales",
    top_ranked_releases="name, year, rank, global_sales",
    top_ranked_since_year="name, year, rank, global_sales",
    top_releases_on_platform="name, NULL, NULL, global_sales",
    top_titles_released_in_year="name, year, NULL, game_total_sales",
    top_titles_in_genre_year="name, NULL, NULL, total_sales",
    top_titles_in_region_year="name, NULL, NULL, total_eu_sales",
    publisher_sales_trend="publisher, year, NULL, total_sales",
    title_release_years="name, year, NULL, NULL",
    releases_per_year="NULL, year, NULL, games_released",
)
SALES_ETL_WITH_REPORTS = over(
    f"SELECT * FROM ({_OVERVIEW}) overview(report, label, year, rank, value)",
    DELIVERED_ROWS,
)

SALES_ETL_PUBLISH_DASHBOARD = over(
    f"""
    SELECT kind, chart, position, label, year, platform, value, share, color FROM (
        SELECT 'bar' AS kind, * FROM ({BAR_CHARTS})
        UNION ALL BY NAME
        SELECT 'ranked_bar' AS kind, *, name AS label, rank::DOUBLE AS value FROM ({RANKED_BAR_CHARTS})
        UNION ALL BY NAME SELECT 'pie' AS kind, * FROM ({PIE_CHARTS})
        UNION ALL BY NAME SELECT 'line' AS kind, * FROM ({LINE_CHARTS})
    )
    """,
    DELIVERED_ROWS,
)

INGEST_CSV_TO_TABLE = DELIVERED_ROWS

INGEST_RERUN_MODES = f"""
SELECT mode, genre, count(*) AS row_count, count(DISTINCT name) AS title_count
FROM (SELECT 'ignore' AS mode, * FROM game_sales_raw UNION ALL SELECT 'overwrite', * FROM ({DELIVERED_ROWS}))
GROUP BY mode, genre
"""

_UNPARSEABLE_CASES = " ".join(
    f"WHEN {name} IS NOT NULL AND {expr} IS NULL THEN '{name}'"
    for name, expr in PARSE_EXPRESSIONS.items()
)
_NULL_CASES = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in COLUMNS)
INGEST_WITH_QUARANTINE = f"""
SELECT line_id, file_id,
       CASE WHEN field_count <> 11 THEN 'wrong_field_count'
            WHEN unreadable IS NOT NULL THEN 'unreadable_value'
            WHEN missing IS NOT NULL THEN 'missing_value'
            ELSE 'accepted' END AS verdict,
       CASE WHEN field_count = 11 THEN coalesce(unreadable, missing) END AS bad_column
FROM (SELECT *, CASE {_UNPARSEABLE_CASES} END AS unreadable, CASE {_NULL_CASES} END AS missing FROM ({DELIVERED_LINES}))
"""

_RELEASES = f"""
SELECT name, platform, count(*) AS row_count, {GROUP_TOTAL}::DOUBLE AS total,
       [sum(na_sales), sum(eu_sales), sum(jp_sales), sum(other_sales)] AS regions
FROM typed WHERE name IS NOT NULL AND platform IS NOT NULL GROUP BY name, platform
"""
DELIVERY_DIFF = f"""
SELECT name, platform,
       CASE WHEN o.row_count IS NULL THEN 'added'
            WHEN n.row_count IS NULL THEN 'missing'
            WHEN o.row_count <> n.row_count OR o.regions IS DISTINCT FROM n.regions THEN 'changed'
            ELSE 'same' END AS status,
       coalesce(o.row_count, 0) AS old_rows, coalesce(n.row_count, 0) AS new_rows,
       o.total AS old_total, n.total AS new_total
FROM ({over(_RELEASES)}) o FULL JOIN ({over(_RELEASES, DELIVERED_ROWS)}) n USING (name, platform)
"""

REPLACE_YEAR_PARTITIONS = f"""
WITH kept AS ({over("SELECT year, global_sales FROM sales")}),
     reloaded AS ({over("SELECT year, global_sales FROM sales WHERE year(year) >= 2010", DELIVERED_ROWS)})
SELECT year, count(*) AS row_count, sum(global_sales)::DOUBLE AS total_sales
FROM (SELECT * FROM kept ANTI JOIN reloaded USING (year) UNION ALL SELECT * FROM reloaded)
GROUP BY year
"""
