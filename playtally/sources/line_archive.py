"""Deliveries archived as a table of lines: ``line_id``, ``file_id`` and ``line``.

``line_id`` is unique and defines the line order within a file. An archive can be queried in place, or restored
to files for jobs that read from a directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.schema import COLUMNS, LANDED_SCHEMA
from playtally.sources.csv_files import MAX_BROADCAST_HEADERS, is_blank, parse_csv_lines
from playtally.sources.sizing import collect_if_small, get_shuffle_partitions

# A part holds about 1 to 100 MB of CSV text.
_MIN_PART_LINES = 10_000
_MAX_PART_LINES = 1_000_000
# Caps the broadcast at the N largest files. Any other file has under 1/N of all lines and is written unsplit.
_MAX_SPLIT_FILES = 100_000


def _header_id() -> Column:
    return F.min(F.when(~is_blank(F.col("line")), F.col("line_id")))


def filter_data_lines(
    lines: DataFrame, max_broadcast_headers: int = MAX_BROADCAST_HEADERS
) -> DataFrame:
    """Filter out blank lines and each file's header.

    Headers are anti-joined on the unique ``line_id``, so a very large file does not skew the join.
    """
    headers = (
        lines.groupBy("file_id").agg(_header_id().alias("line_id")).select("line_id")
    )
    collected_headers = collect_if_small(headers, max_broadcast_headers)
    if collected_headers is not None:
        headers = F.broadcast(collected_headers)
    return lines.filter(~is_blank(F.col("line"))).join(headers, "line_id", "left_anti")


def parse_delivered_rows(lines: DataFrame) -> DataFrame:
    """Parse each data line into a row with the landed schema."""
    return parse_csv_lines(filter_data_lines(lines), "line", LANDED_SCHEMA).select(
        *COLUMNS
    )


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Restore each archived file byte for byte as a single file in ``output_dir/file_id=<id>``.

    Each file is written by a single task. Prefer `restore_parts` unless the exact original files are needed.
    """
    _write_in_order(lines, ["file_id"], output_dir)


def restore_parts(
    lines: DataFrame,
    output_dir: str,
    lines_per_part: int | None = None,
    under: Sequence[str] = (),
) -> None:
    """Restore files to ``output_dir/file_id=<id>``, splitting large ones into parts that each repeat the header.

    ``lines_per_part`` defaults to the average lines per shuffle partition, clamped to the part size limits.
    ``under`` lists partition columns placed above ``file_id``; their values must be constant within a file.
    """
    if lines_per_part is None:
        lines_per_partition = lines.count() // get_shuffle_partitions(
            lines.sparkSession
        )
        lines_per_part = min(max(lines_per_partition, _MIN_PART_LINES), _MAX_PART_LINES)
    large_files = (
        lines.groupBy("file_id")
        .agg(
            F.ceil(F.count("*") / lines_per_part).alias("parts"),
            _header_id().alias("header_id"),
        )
        .filter(F.col("parts") > 1)
        .orderBy(F.desc("parts"), "file_id")
        .limit(_MAX_SPLIT_FILES)
    )
    num_parts = F.coalesce("parts", F.lit(1))
    all_parts = F.sequence(F.lit(0), num_parts - 1)
    hashed_part = F.array(F.pmod(F.xxhash64("line_id"), num_parts))
    target_parts = F.when(F.col("line_id") == F.col("header_id"), all_parts).otherwise(
        hashed_part
    )
    lines_with_part = lines.join(
        F.broadcast(large_files), "file_id", "left"
    ).withColumn("part", F.explode(target_parts))
    _write_in_order(lines_with_part, [*under, "file_id", "part"], output_dir)


def extract_file_id(path: Column) -> Column:
    """Extract the ``file_id`` from a restored file's path."""
    return F.regexp_extract(path, r".*/file_id=(-?\d+)/", 1).try_cast("bigint")


def _write_in_order(
    lines: DataFrame, partition_cols: list[str], output_dir: str
) -> None:
    sorted_lines = lines.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_id"
    )
    writer = sorted_lines.select(*partition_cols, "line").write.partitionBy(
        *partition_cols
    )
    writer.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none", lineSep="\n"
    )
