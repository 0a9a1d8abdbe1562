"""Test data and builders. All titles, sales figures and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.plans.cleaning import clean
from playtally.schema import (
    COLUMNS,
    LANDED_SCHEMA,
    LINE_SCHEMA,
    MEASURES,
    PALETTE_SCHEMA,
    REGIONS,
    REVISION_SCHEMA,
)

HEADER = "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales"

SALES_CSV = f"""{HEADER}
1,Alpha,P1,2001,Action,Acme,4.00,3.00,2.00,1.00,10.00
2,Beta,P2,2010,Action,Bolt,3.00,3.00,1.00,1.00,8.01
3,Alpha,P2,2012,Action,Acme,2.00,2.00,0.50,0.50,5.00
4,Gamma,P1,2010,Action-Adventure,Bolt,2.00,1.00,1.00,1.00,5.00
5,"Delta, Part 2",P3,N/A,Puzzle,Acme,1.00,1.00,1.00,1.00,4.00
6,Epsilon,P3,2012,Puzzle,,1.00,1.50,0.25,0.25,3.00
7,Beta,P1,2010,Action,Bolt,1.00,0.50,,0.50,2.00
8,Zeta,P2,2001,Sports,N/A,0.50,0.50,oops,0.50,1.50
9,Eta,P3,2009-12-31,Sports,Acme,0.10,0.20,0.00,0.00,0.30
10,Theta,P1,2001,Sports,Bolt,6.00,3.00,2.00,1.00,0.12
"""

START_TIME = datetime(2021, 1, 1)


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def sale(
    name: str | None, platform: str | None = "P1", total: object = 1, **values: object
) -> dict:
    """Build a raw sales row with all of ``total`` attributed to North America."""
    row = {
        "name": name,
        "platform": platform,
        "year": 2000,
        "genre": "Action",
        "publisher": "Acme",
    }
    row |= dict.fromkeys(REGIONS, 0) | {"na_sales": total} | values
    return {
        column: None if value is None else str(value) for column, value in row.items()
    }


def make_revision(
    revision_id: int,
    row: dict,
    hour: float,
    kind: str | None = "upsert",
    delay: float = 0,
) -> dict:
    """Build a revision made ``hour`` hours after `START_TIME` and received ``delay`` hours later."""
    revised_at = START_TIME + timedelta(hours=hour)
    timestamps = {
        "revised_at": revised_at,
        "received_at": revised_at + timedelta(hours=delay),
    }
    return row | timestamps | {"revision_id": revision_id, "change_kind": kind}


def landed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_dataframe(spark, rows, LANDED_SCHEMA)


def create_cleaned_dataframe(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean(landed(spark, rows))


def write_parquet(path: Path, rows: Iterable[dict | tuple], schema: StructType) -> None:
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(
    folder: Path,
    sales: Sequence = (),
    lines: Sequence = (),
    revisions: Sequence = (),
    palette: Sequence = (),
) -> str:
    """Write the sales input tables to ``folder`` as Parquet and return its path."""
    write_parquet(folder / "game_sales_raw.parquet", sales, LANDED_SCHEMA)
    write_parquet(folder / "game_csv_lines.parquet", lines, LINE_SCHEMA)
    write_parquet(folder / "game_sales_revisions.parquet", revisions, REVISION_SCHEMA)
    write_parquet(folder / "platform_colors.parquet", palette, PALETTE_SCHEMA)
    return str(folder)


_EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "N/A",
    'a "b", c',
    "back\\",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f3b2",
    "x ",
    "\tx",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "-",
    "NaN",
    "0,25",
    " .5 ",
    "+0.10",
    "1.3E-01",
    "0.005",
    "-0.045",
    "1e16",
    "1d",
    "7e8",
]
_VALUES_BY_COLUMN = {
    "rank": (
        [str(rank) for rank in range(1, 40)],
        [None, "1.0", "-3", " 7\t", "2147483647", "2147483648"],
    ),
    "name": (
        [f"Title {n}" for n in range(60)] + ["Just Cause 2", "title 1", "Title  2"],
        _EDGE_CASE_LABELS,
    ),
    "platform": (["PS4", "Wii", "DS", "X360", "ps4"], _EDGE_CASE_LABELS),
    "year": (
        ["2001", "2008", "2009", "2010", "2012", "2010-12-31", "2012-12"],
        [
            None,
            "N/A",
            "0000",
            "0001",
            "1582-10-10",
            "9999-12-31",
            "2011-02-30",
            " 2001 ",
            "2010-1-1",
        ],
    ),
    "genre": (["Action", "Action-Adventure", "action", "Puzzle"], _EDGE_CASE_LABELS),
    "publisher": (
        ["Activision", "Activision ", "Acme", "Bolt, Inc."],
        _EDGE_CASE_LABELS,
    ),
} | dict.fromkeys(
    MEASURES,
    (["0", "0", "0.01", "0.1", "0.2", "0.3", "1.25", "-0.1"], _EDGE_CASE_AMOUNTS),
)


def _generate_dirty_rows(rng: random.Random, count: int) -> list[dict]:
    """Generate rows with ties and edge-case values. About a third are duplicates of one hot-key row."""
    hot_key_row = sale(
        "Title 0",
        "PS4",
        "0.3",
        rank=5,
        year=2010,
        publisher="Activision",
        global_sales="0.3",
    )
    return [
        (
            hot_key_row
            if rng.random() < 1 / 3
            else {
                column: rng.choice(edge_cases if rng.random() < 0.1 else typical)
                for column, (typical, edge_cases) in _VALUES_BY_COLUMN.items()
            }
        )
        for _ in range(count)
    ]


def _generate_dirty_line(rng: random.Random, row: dict) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[column] for column in COLUMNS
    )
    line = buffer.getvalue()
    truncated = line[: rng.randrange(len(line))]
    malformed = [
        truncated,
        line + ",extra",
        "#" + line.replace('"', ""),
        HEADER,
        "",
        "  ",
        "," * 10,
    ]
    return rng.choices([line, *malformed], weights=[30, 8, 1, 1, 1, 1, 1, 1])[0]


def write_dirty_dataset(folder: Path, seed: int = 0) -> str:
    """Write a small dataset with every kind of data quality issue and a hot key in each sales table."""
    rng = random.Random(seed)
    sales = _generate_dirty_rows(rng, 600) + [
        sale("No figure for Japan", jp_sales=None, genre="Lone", publisher="Lone"),
        sale("Sums to nothing", "Zero", 0, year=1975, publisher="Zero"),
        sale("Line\r\nbreak\r", genre="Line\nbreak"),
        dict.fromkeys(COLUMNS),
    ]

    lines_by_file = {
        7: ["", "  ", HEADER]
        + [_generate_dirty_line(rng, row) for row in _generate_dirty_rows(rng, 300)],
        -1: [HEADER, "\t", " \x0c "]
        + [_generate_dirty_line(rng, row) for row in _generate_dirty_rows(rng, 100)],
        2**40: [HEADER],
        3: [""],
    }
    lines = [
        (10 * line_number + offset, file_id, line)
        for offset, (file_id, file_lines) in enumerate(lines_by_file.items())
        for line_number, line in enumerate(file_lines)
    ]

    revisions = [
        make_revision(
            revision_id,
            row,
            hour=rng.randrange(0, 96, 6),
            kind=rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE", None]),
            delay=rng.choice([-1, 0, 24, 24.001, 700]),
        )
        for revision_id, row in enumerate(_generate_dirty_rows(rng, 250))
    ]
    revisions += rng.choices(revisions, k=40)
    rng.shuffle(lines)
    rng.shuffle(revisions)
    return write_dataset(
        folder,
        sales,
        lines,
        revisions,
        [("PS4", "red"), ("Wii", None), ("Unused", "red")],
    )
