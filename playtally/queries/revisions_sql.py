"""The revision feed queries in DuckDB SQL."""

from playtally.queries.inputs_sql import (
    ALL_COLUMNS,
    GROUP_TOTAL,
    REVISED_ROWS,
    curated,
    over,
    union_per_dimension,
)

MERGE_SALES_REVISIONS = REVISED_ROWS

RECURATE_AFTER_REVISIONS = curated(f"SELECT {ALL_COLUMNS} FROM ({REVISED_ROWS})")

_TOTALS = union_per_dimension(f"""
SELECT '$dimension' AS dimension, $dimension AS label, {GROUP_TOTAL} AS total
FROM typed WHERE $dimension IS NOT NULL GROUP BY $dimension
""")
REVISED_GROUP_TOTALS = f"""
SELECT dimension, label, o.total::DOUBLE AS old_total, n.total::DOUBLE AS new_total
FROM ({over(_TOTALS)}) o FULL JOIN ({over(_TOTALS, REVISED_ROWS)}) n USING (dimension, label)
WHERE o.total IS DISTINCT FROM n.total
"""

RELEASE_REVISION_HISTORY = over(
    """
    SELECT revision_id, name, platform, row_number() OVER history AS version, revised_at AS valid_from,
           lead(revised_at) OVER history AS valid_to, deleted, total::DOUBLE AS global_sales,
           (total - lag(total) OVER history)::DOUBLE AS sales_change
    FROM (
        SELECT *, change_kind IS NOT DISTINCT FROM 'delete' AS deleted, if(deleted, NULL, global_sales) AS total
        FROM sales
    )
    WINDOW history AS (PARTITION BY name, platform ORDER BY revised_at, revision_id)
    """,
    "SELECT DISTINCT * FROM game_sales_revisions WHERE name IS NOT NULL AND platform IS NOT NULL",
)
