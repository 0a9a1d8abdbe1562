"""DuckDB SQL for the expected results of the streaming jobs after all input is processed."""

from playtally.queries.inputs_sql import (
    DELIVERED_ROWS,
    GROUP_TOTAL,
    LATEST_REVISIONS,
    REVISED_ROWS,
    select_with_doubles,
    over,
    union_per_dimension,
)
from playtally.schema import MEASURES

STREAM_CSV_INGEST = over(
    f"SELECT {select_with_doubles(*MEASURES)} FROM sales", DELIVERED_ROWS
)

STREAM_DIMENSION_TOTALS = over(
    union_per_dimension(
        f"""
        SELECT '$dimension' AS dimension, $dimension AS label, count(*) AS row_count,
               {GROUP_TOTAL}::DOUBLE AS total_sales
        FROM sales WHERE $dimension IS NOT NULL GROUP BY $dimension
        """,
        ("publisher", "platform", "genre"),
    )
)

STREAM_RELEASES_PER_YEAR = over(
    "SELECT year, count(DISTINCT name) AS games_released FROM sales WHERE name IS NOT NULL GROUP BY year"
)

STREAM_CURRENT_RELEASES = over(
    """
    SELECT name, platform, revision_id, year, genre, publisher, global_sales::DOUBLE AS global_sales
    FROM sales WHERE change_kind IS DISTINCT FROM 'delete'
    """,
    LATEST_REVISIONS,
)

STREAM_TOP_TITLES = over(
    f"""
    SELECT row_number() OVER (ORDER BY total DESC, name)::INTEGER AS position, name, total::DOUBLE AS total_sales
    FROM (SELECT name, {GROUP_TOTAL} AS total FROM sales WHERE name IS NOT NULL GROUP BY name)
    QUALIFY position <= 10
    """,
    REVISED_ROWS,
)

STREAM_DAILY_REVISIONS = """
SELECT revised_at::DATE AS day, platform, count(*) AS revision_count,
       count(*) FILTER (change_kind = 'delete') AS delete_count,
       count(*) FILTER (received_at > revised_at + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM game_sales_revisions) GROUP BY 1, 2
"""

_REVISED_TOTALS = over(
    "SELECT DISTINCT revision_id, name, platform, global_sales AS revised FROM sales",
    "SELECT * FROM game_sales_revisions WHERE change_kind IS DISTINCT FROM 'delete'",
)
_MAX_LANDED_TOTALS = over(
    "SELECT name, platform, max(global_sales) AS highest FROM sales GROUP BY name, platform"
)
STREAM_REVISION_ALERTS = f"""
SELECT revision_id, name, platform,
       CASE WHEN name IS NULL OR platform IS NULL THEN 'no_key'
            WHEN revised IS NULL THEN 'no_total'
            WHEN revised < highest THEN 'decrease' END AS alert,
       revised::DOUBLE AS revised_total, highest::DOUBLE AS landed_total
FROM ({_REVISED_TOTALS}) LEFT JOIN ({_MAX_LANDED_TOTALS}) USING (name, platform)
WHERE alert IS NOT NULL
"""
