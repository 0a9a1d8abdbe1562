"""CSV readers and writers for deliveries and exports.

In a delivery, blank lines are ignored and each file's first non-blank line is its header. Fields are
comma-separated and map to columns by position. A field may be double-quoted, with embedded quotes escaped by
doubling; backslash and ``#`` are literal. No field spans lines, so Spark can split a large file across tasks.
Empty and missing fields are null and extra fields are dropped.

Spark's CSV reader skips tab-only lines, fails on very wide lines and cannot distinguish a lone quote from a truncated
field. Deliveries are therefore read as text lines, and files, streams and archives all go through `parse_csv_lines`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from playtally.functions.labels import trim_to_null
from playtally.sources.watched import file_stream_reader

# Header ids are 8 bytes each, so this caps the broadcast at 8 MB.
MAX_BROADCAST_HEADERS = 1_000_000

_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # The default setting drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "multiLine": "true",
}

_TEXT_SCHEMA = StructType([StructField("value", StringType())])
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+'
_QUOTED_FIELD_PATTERN = rf'^"({_QUOTED_CONTENT_PATTERN})"?\z'


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the CSV files under ``path`` as string columns. Without a ``schema``, names come from the first header."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines = _index_non_blank_lines(_with_fixed_splits(_with_file_metadata(text_df)))
    return _parse_data_rows(
        lines,
        schema or _infer_schema_from_header(lines),
        files=len(text_df._jdf.inputFiles()),
    )


def watch_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return an unstarted stream that parses new files like `read_csv` and passes each batch to ``write_batch``."""
    text_df = file_stream_reader(spark, _TEXT_SCHEMA, files_per_batch).text(path)
    return _with_file_metadata(text_df).writeStream.foreachBatch(
        lambda lines, batch_id: write_batch(
            _parse_data_rows(_index_non_blank_lines(lines), schema, files_per_batch),
            batch_id,
        )
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Tabs count as data."""
    return F.trim(line) == ""


def parse_csv_lines(lines: DataFrame, line_col: str, schema: StructType) -> DataFrame:
    """Parse the CSV line in ``line_col`` and add its fields as string columns named by ``schema``.

    Fields beyond the schema are not parsed. A field with text after its closing quote is left unchanged.
    """
    line, num_fields = F.col(line_col), len(schema)
    line_prefix = F.regexp_extract(
        F.concat(F.lit(","), line), rf"^(?:,{_FIELD_PATTERN}){{1,{num_fields}}}+", 0
    )
    quote_aware_fields = F.regexp_extract_all(
        line_prefix, F.lit(f",({_FIELD_PATTERN})")
    )
    fields = F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",", num_fields + 1)
    )

    def parse_field(index: int) -> Column:
        field = f"get(_fields, {index})"
        is_quoted = (
            f"""startswith({field}, '"') AND {field} RLIKE r'{_QUOTED_FIELD_PATTERN}'"""
        )
        unquoted = f"""replace(regexp_extract({field}, r'{_QUOTED_FIELD_PATTERN}'), '""', '"')"""
        return F.expr(f"if({is_quoted}, nullif({unquoted}, ''), nullif({field}, ''))")

    # Exploding a single-element array blocks predicate pushdown, so downstream filters do not re-split the line.
    split_df = lines.withColumn("_fields", F.explode(F.array(fields)))
    return split_df.select(
        "*",
        *(parse_field(index).alias(name) for index, name in enumerate(schema.names)),
    ).drop("_fields")


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line, including empty ones."""
    unquoted = F.when(
        line.contains('"'),
        F.regexp_replace(line, rf'(?<![^,])"{_QUOTED_CONTENT_PATTERN}"?', ""),
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "make_valid_utf8(value) AS _line",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the assignment of file splits to partitions, as in a streaming micro-batch.

    Otherwise Spark replans the splits each time the scan is used, based on the current number of executors.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _index_non_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_id", F.monotonically_increasing_id()).filter(
        ~is_blank(F.col("_line"))
    )


def _parse_data_rows(lines: DataFrame, schema: StructType, files: int) -> DataFrame:
    """Parse each non-header line into a row. A first pass finds the headers, shuffling only one row per split."""
    headers = lines.groupBy("_file", "_split").agg(F.min("_id").alias("_id"))
    headers = headers.groupBy("_file").agg(F.min_by("_id", "_split").alias("_id"))
    data_lines = lines.join(
        F.broadcast(headers) if files <= MAX_BROADCAST_HEADERS else headers,
        "_id",
        "left_anti",
    )
    return parse_csv_lines(data_lines.select("_line"), "_line", schema).drop("_line")


def _infer_schema_from_header(lines: DataFrame) -> StructType:
    header = (
        lines.orderBy("_file", "_split", "_id")
        .limit(1)
        .select("_line", field_count(F.col("_line")))
        .first()
    )
    if header is None:
        raise ValueError("the delivery has no header; pass a schema")
    positional_schema = StructType(
        [StructField(f"_c{index}", StringType()) for index in range(header[1])]
    )
    header_df = lines.sparkSession.range(1).select(F.lit(header[0]).alias("_line"))
    names = parse_csv_lines(header_df, "_line", positional_schema).first()[1:]
    return StructType(
        [
            StructField(name or default_name, StringType())
            for name, default_name in zip(names, positional_schema.names)
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that each have a header. String columns are trimmed."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    trimmed_df = df.withColumns({name: trim_to_null(df[name]) for name in string_cols})
    trimmed_df.write.options(**_EXPORT_OPTIONS).csv(path, mode="overwrite")


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, including multiline values. Malformed records raise an error."""
    return spark.read.options(**_EXPORT_OPTIONS).csv(
        path, schema=schema, mode="FAILFAST"
    )
