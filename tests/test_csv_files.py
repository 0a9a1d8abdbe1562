"""Tests for the CSV dialect and the line archive. The malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.plans.cleaning import apply_types
from playtally.queries.loading import list_landing_files
from playtally.schema import COLUMNS, LANDED_SCHEMA
from playtally.sources import line_archive
from playtally.sources.csv_files import (
    field_count,
    read_csv,
    read_exported_csv,
    parse_csv_lines,
    watch_csv,
    write_csv,
)
from playtally.sources.dataset import read_delivery_lines
from playtally.sources.listing import list_files
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import HEADER, create_dataframe

# Maps each raw line to its expected field count and first three fields.
PARSING_CASES = {
    "1,plain, spaced ": (3, "1", "plain", " spaced "),
    '"x, y","say ""hi""",""': (3, "x, y", 'say "hi"', None),
    'back\\,"slash\\",N/A': (3, "back\\", "slash\\", "N/A"),
    "#1,b,c,extra,": (5, "#1", "b", "c"),
    "short": (1, "short", None, None),
    ",,": (3, None, None, None),
    '1,"cut, off': (2, "1", "cut, off", None),
    '1,"': (2, "1", None, None),
    '1,"""",c': (3, "1", '"', "c"),
    '5" disc,b,c': (3, '5" disc', "b", "c"),
    '"\0,",b,c': (3, "\0,", "b", "c"),
    '1,""""': (2, "1", '"', None),
    '"closed"early,b': (2, '"closed"early', "b", None),
    "\t": (1, "\t", None, None),
    " \x0c\x01 ": (1, " \x0c\x01 ", None, None),
    "wide" + "," * 200_000: (200_001, "wide", None, None),
    '"wide"' + ',""' * 200_000: (200_001, "wide", None, None),
    '"' + '""' * 50_000 + '",b': (2, '"' * 50_000, "b", None),
    "A,B,C": (3, "A", "B", "C"),
}


@pytest.fixture
def three_columns(spark):
    return StructType.fromDDL("a string, b string, c string")


@pytest.fixture
def delivery(tmp_path):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "one.csv").write_text(
        "\n".join(["", "  ", "A,B,C", *PARSING_CASES, "", "   "])
    )
    (delivery_dir / "only_header.csv").write_text("A,B,C\n")
    (delivery_dir / "tab_for_a_header.csv").write_text("\n\t\n")
    return str(delivery_dir)


def test_read_csv_drops_only_blank_lines_and_first_header(
    spark, delivery, three_columns
):
    assert_same_rows(
        read_csv(spark, delivery, three_columns),
        [fields[1:] for fields in PARSING_CASES.values()],
    )


def test_streaming_read_matches_batch_read(spark, tmp_path, delivery, three_columns):
    streamed_rows = []
    stream = watch_csv(
        spark,
        delivery,
        three_columns,
        2,
        lambda batch_df, _: streamed_rows.extend(collect_tuples(batch_df)),
    )
    stream.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_same_rows(streamed_rows, [fields[1:] for fields in PARSING_CASES.values()])


def test_parse_csv_lines_matches_file_parsing(spark, three_columns):
    parsed_df = parse_csv_lines(
        create_dataframe(spark, [(line,) for line in PARSING_CASES], "line string"),
        "line",
        three_columns,
    )
    assert collect_tuples(
        parsed_df.select(field_count(F.col("line")), "a", "b", "c")
    ) == list(PARSING_CASES.values())


def test_header_is_detected_beyond_first_split_and_after_split_size_changes(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 100)
    (tmp_path / "late.csv").write_text("\n" * 250 + "A\n" * 200)
    df = read_csv(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", 70)
    assert collect_tuples(df.groupBy("A").count()) == [("A", 199)]


def test_large_file_is_read_in_multiple_partitions(
    spark, configure, tmp_path, three_columns
):
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    (tmp_path / "large.csv").write_text(
        "A,B,C\n" + "".join(f'{n},"open,\n' for n in range(1_000))
    )
    df = read_csv(spark, str(tmp_path), three_columns)
    assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(df, [(str(n), "open,", None) for n in range(1_000)])


def test_read_csv_without_schema_uses_header_names(spark, sheet_dir, sheet):
    df = read_csv(spark, sheet_dir)
    assert df.dtypes == [(name, "string") for name in HEADER.split(",")]
    assert apply_types(df).columns == list(COLUMNS)
    assert_same_rows(apply_types(df), collect_tuples(sheet))


def test_export_round_trip_preserves_values_except_surrounding_whitespace(
    spark, tmp_path
):
    preserved = [
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "a\nb",
        "a\r\nb\rc",
        "\x01,\x00",
        "\xa0é🎲",
        "\ufeffx",
        "null",
        None,
    ]
    normalized = {" a\t": "a", "": None, " \n": None}
    labels = {label: label for label in preserved} | normalized
    day = date(1, 1, 1)
    df = create_dataframe(
        spark,
        [(label, day, 1e15, label) for label in labels],
        "a string, b date, c double, d string",
    )
    write_csv(df, str(tmp_path))
    expected = [(label, day, 1e15, label) for label in labels.values()]
    assert_same_rows(read_exported_csv(spark, str(tmp_path), df.schema), expected)


def archived_files(spark, data_dir):
    files = {}
    for _, file_id, line in sorted(
        collect_tuples(read_delivery_lines(spark, data_dir))
    ):
        files[file_id] = files.get(file_id, b"") + line.encode() + b"\n"
    return files


def test_restored_files_match_archive_byte_for_byte(
    spark, configure, messy_dir, tmp_path
):
    configure("spark.sql.files.maxRecordsPerFile", 10)
    line_archive.restore_files(
        read_delivery_lines(spark, messy_dir).repartition(5), str(tmp_path / "files")
    )
    for file_id, content in archived_files(spark, messy_dir).items():
        assert [
            path.read_bytes()
            for path in tmp_path.glob(f"files/file_id={file_id}/part-*")
        ] == [content]


def test_restore_parts_splits_large_file_and_preserves_rows(spark, messy_dir, tmp_path):
    lines_df = read_delivery_lines(spark, messy_dir)
    line_archive.restore_parts(lines_df, str(tmp_path / "parts"), lines_per_part=50)
    assert len(list(tmp_path.glob("parts/file_id=7/*/part-*"))) == 7
    restored_df = read_csv(spark, str(tmp_path / "parts"), LANDED_SCHEMA)
    assert_same_rows(
        restored_df, collect_tuples(line_archive.parse_delivered_rows(lines_df))
    )


@pytest.mark.usefixtures("as_if_large")
def test_headers_are_removed_when_broadcast_limit_is_exceeded(spark, messy_dir):
    lines_df = read_delivery_lines(spark, messy_dir)
    assert_same_rows(
        line_archive.filter_data_lines(lines_df, max_broadcast_headers=1),
        collect_tuples(line_archive.filter_data_lines(lines_df)),
    )


def test_list_files_returns_only_data_files(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name, text in {
        "a.csv": "abc",
        "deep/b.csv": "é",
        "empty.csv": "",
        "_marker": "x",
        ".hidden": "x",
    }.items():
        (tmp_path / name).write_text(text)
    listing_df = list_files(spark, str(tmp_path)).select(
        "path", "size_bytes", F.unix_seconds("modified_at")
    )
    files = [tmp_path / "a.csv", tmp_path / "deep/b.csv"]
    assert_same_rows(
        listing_df,
        [
            (f"file:{path}", path.stat().st_size, int(path.stat().st_mtime))
            for path in files
        ],
    )


def test_landing_file_sizes_match_archived_content(spark, messy_dir, empty_dir):
    expected_sizes = [
        (file_id, len(content))
        for file_id, content in archived_files(spark, messy_dir).items()
    ]
    assert_same_rows(
        list_landing_files(spark, messy_dir).dropna().select("file_id", "size_bytes"),
        expected_sizes,
    )
    assert list_landing_files(spark, empty_dir).isEmpty()
