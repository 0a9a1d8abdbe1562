"""The data quality checks in DuckDB SQL."""

from playtally.queries.inputs_sql import (
    ALL_COLUMNS,
    GROUP_TOTAL,
    PARSE_EXPRESSIONS,
    ROW_TOTAL,
    over,
    union_per_dimension,
)
from playtally.schema import COLUMNS, MEASURES

_TARGET_TYPES = {"rank": "int", "year": "date"} | dict.fromkeys(MEASURES, "double")

COLUMN_CAST_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, 'string' AS source_type, '{_TARGET_TYPES.get(name, "string")}' AS target_type,
           count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_count,
           count({name}) FILTER ({PARSE_EXPRESSIONS.get(name, name)} IS NULL) AS failed_count
    FROM game_sales_raw
    """ for name in COLUMNS)

UNREADABLE_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS text, count(*) AS row_count
    FROM game_sales_raw WHERE {name} IS NOT NULL AND {parse_expr} IS NULL GROUP BY {name}
    """ for name, parse_expr in PARSE_EXPRESSIONS.items())

TOTAL_MISMATCH_ROWS = over(f"""
SELECT rank, name, platform, global_sales::DOUBLE AS supplied_total, {ROW_TOTAL}::DOUBLE AS recomputed_total,
       (global_sales - {ROW_TOTAL})::DOUBLE AS difference
FROM typed WHERE global_sales IS DISTINCT FROM {ROW_TOTAL}
""")

TITLES_WITH_SEVERAL_YEARS = over("""
SELECT name, count(DISTINCT year) AS year_count, min(year) AS first_year, max(year) AS last_year
FROM sales WHERE name IS NOT NULL GROUP BY name HAVING year_count > 1
""")

REPEATED_RELEASE_KEYS = over(
    """
    SELECT name, platform, count(*) AS row_count, count(DISTINCT text) AS version_count,
           min(global_sales)::DOUBLE AS min_total, max(global_sales)::DOUBLE AS max_total
    FROM sales WHERE name IS NOT NULL AND platform IS NOT NULL GROUP BY name, platform HAVING count(*) > 1
    """,
    f"SELECT *, [{ALL_COLUMNS}] AS text FROM game_sales_raw",
)

_LABEL_COUNTS = union_per_dimension("""
SELECT '$dimension' AS dimension, $dimension AS label, count(*) AS row_count
FROM game_sales_raw WHERE $dimension IS NOT NULL GROUP BY $dimension
""")
LABEL_SPELLING_VARIANTS = f"""
SELECT dimension, label, folded, row_count,
       first_value(label) OVER (PARTITION BY dimension, folded ORDER BY row_count DESC, label) AS usual_label
FROM (
    SELECT *, translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM ({_LABEL_COUNTS})
)
QUALIFY count(*) OVER (PARTITION BY dimension, folded) > 1
"""

TOTALS_RECONCILIATION = over(union_per_dimension(f"""
    SELECT '$dimension' AS dimension,
           coalesce(sum(amount), 0)::DOUBLE AS all_sales,
           coalesce(sum(amount) FILTER (total IS NOT NULL), 0)::DOUBLE AS reported_sales,
           coalesce(sum(amount) FILTER ($dimension IS NULL), 0)::DOUBLE AS unlabelled_sales,
           coalesce(sum(amount) FILTER ($dimension IS NOT NULL AND total IS NULL), 0)::DOUBLE AS voided_sales,
           coalesce(sum(global_sales), 0)::DOUBLE AS complete_row_sales
    FROM (SELECT *, list_sum([na_sales, eu_sales, jp_sales, other_sales]) AS amount FROM sales)
    LEFT JOIN (SELECT $dimension, {GROUP_TOTAL} AS total FROM sales GROUP BY 1) USING ($dimension)
    """))
