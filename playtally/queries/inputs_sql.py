"""Shared DuckDB SQL fragments. Each table in the data directory is available as a view of the same name."""

from playtally.schema import COLUMNS, GROUP_TOTAL_COLUMNS, LABELS, MEASURES

ALL_COLUMNS = ", ".join(COLUMNS)
ROW_TOTAL = "(na_sales + eu_sales + jp_sales + other_sales)"
GROUP_TOTAL = "(sum(na_sales) + sum(eu_sales) + sum(jp_sales) + sum(other_sales))"

_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _parse_sql(column: str, pattern: str, cast_template: str) -> str:
    trimmed = f"trim({column}, {_WHITE_SPACE})"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {cast_template.format(text=trimmed)} END"


# SQL expressions that parse each non-label column from its raw string.
PARSE_EXPRESSIONS = {
    "rank": _parse_sql("rank", r"[+-]?\d+", "TRY_CAST({text} AS INTEGER)"),
    "year": _parse_sql(
        "year",
        r"\d{4}(-\d\d){0,2}",
        "if({text} >= '0001', TRY_CAST(left({text} || '-01-01', 10) AS DATE), NULL)",
    ),
} | {
    measure: _parse_sql(
        measure,
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        "TRY_CAST({text} AS DECIMAL(18, 2))::DECIMAL(30, 2)",
    )
    for measure in MEASURES
}

LANDED_ROWS = "SELECT * FROM game_sales_raw"

_FIELDS = ", ".join(
    f"fields[{index}] AS {column}" for index, column in enumerate(COLUMNS, start=1)
)

DELIVERED_LINES = f"""
SELECT line_id, file_id, len(fields) AS field_count, {_FIELDS}
FROM (
    SELECT line_id, file_id,
           [nullif(if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
    FROM game_csv_lines
    WHERE trim(line, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_id) > 1
)
"""
DELIVERED_ROWS = f"SELECT {ALL_COLUMNS} FROM ({DELIVERED_LINES})"

LATEST_REVISIONS = """
SELECT * FROM game_sales_revisions
WHERE name IS NOT NULL AND platform IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, platform ORDER BY revised_at DESC, revision_id DESC) = 1
"""

REVISED_ROWS = f"""
SELECT {ALL_COLUMNS}, NULL::BIGINT AS revision_id
FROM game_sales_raw ANTI JOIN game_sales_revisions USING (name, platform)
UNION ALL
SELECT {ALL_COLUMNS}, revision_id FROM ({LATEST_REVISIONS}) WHERE change_kind IS DISTINCT FROM 'delete'
"""


def over(query: str, source_sql: str = LANDED_ROWS) -> str:
    """Wrap ``query`` with CTEs over ``source_sql``: ``landed`` (raw strings), ``typed`` and ``sales`` (repaired)."""
    parsed_columns = ", ".join(
        f"{expr} AS {column}" for column, expr in PARSE_EXPRESSIONS.items()
    )
    return f"""
WITH landed AS ({source_sql}),
     typed AS (SELECT * REPLACE ({parsed_columns}) FROM landed),
     sales AS (SELECT * REPLACE (make_date(year(year), 1, 1) AS year, {ROW_TOTAL} AS global_sales) FROM typed)
SELECT * FROM ({query})
"""


def select_with_doubles(*columns: str) -> str:
    """Build a select list of all columns, casting the given ones to DOUBLE."""
    return f"* REPLACE ({', '.join(f'{column}::DOUBLE AS {column}' for column in columns)})"


def union_per_dimension(template: str, dimensions: tuple[str, ...] = LABELS) -> str:
    """Substitute each dimension for ``$dimension`` in ``template`` and combine the queries with UNION ALL."""
    return " UNION ALL ".join(
        f"({template.replace('$dimension', name)})" for name in dimensions
    )


_TOTALS = ", ".join(
    f"(SELECT {GROUP_TOTAL} FROM included peers WHERE peers.{label} = included.{label}) AS {total}"
    for label, total in GROUP_TOTAL_COLUMNS.items()
)


def curated(source_sql: str = LANDED_ROWS, condition: str = "true") -> str:
    """Build the curated table query from the raw rows of ``source_sql``, filtered by ``condition`` after casting."""
    return over(
        f"""
        WITH included AS (SELECT * FROM typed WHERE {condition}),
             enriched AS (
                 SELECT * REPLACE (make_date(year(year), 1, 1) AS year, {ROW_TOTAL} AS global_sales), {_TOTALS}
                 FROM included
             )
        SELECT {select_with_doubles(*MEASURES, *GROUP_TOTAL_COLUMNS.values())} FROM (
            SELECT * REPLACE (row_number() OVER (ORDER BY global_sales DESC, {ALL_COLUMNS}) AS rank)
            FROM enriched
        )
        """,
        source_sql,
    )


def as_csv_export(query: str) -> str:
    """Wrap ``query`` to mimic a CSV round trip, which trims labels and turns empty ones into nulls."""
    labels = ", ".join(
        f"nullif(trim({label}, {_WHITE_SPACE}), '') AS {label}" for label in LABELS
    )
    return f"SELECT * REPLACE ({labels}) FROM ({query})"
