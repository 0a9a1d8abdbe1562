"""Ingestion of CSV deliveries: raw loads, loads with line-level validation, and reloads by release year."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.measures import row_sum
from playtally.functions.predicates import all_not_null
from playtally.functions.years import since_year
from playtally.plans.cleaning import clean, get_column_parsers
from playtally.schema import COLUMNS, LANDED_SCHEMA, REGIONS, RELEASE_KEY
from playtally.sources.catalog import create_table
from playtally.sources.csv_files import field_count, read_csv, parse_csv_lines
from playtally.sources.partitioned import replace_partitions, write_partitioned


def ingest(
    spark: SparkSession,
    source: str,
    table: str,
    mode: str = "ignore",
    location: str | None = None,
) -> DataFrame:
    """Load the CSV files under ``source`` into the all-string Parquet table ``table`` and return its rows.

    An existing table is left unchanged unless ``mode`` is ``"overwrite"``. In both cases, the source files
    are registered as a session-scoped temp view, named by `delivery_view_name`.
    """
    view_name = delivery_view_name(table)
    read_csv(spark, source, LANDED_SCHEMA).createOrReplaceTempView(view_name)
    create_table(spark.table(view_name), table, mode, location)
    return spark.table(table)


def delivery_view_name(table: str) -> str:
    """Return the name of the temp view over the latest source files for ``table``."""
    return f"{table.replace('.', '_').replace('`', '')}_delivery"


def validate_lines(data_lines: DataFrame) -> DataFrame:
    """Parse each CSV ``line`` and add its typed values, a ``verdict`` and the leftmost ``bad_column``.

    ``verdict`` is the first matching status, in this order: ``wrong_field_count``, ``unreadable_value``,
    ``missing_value``, ``accepted``.
    """
    fields = parse_csv_lines(data_lines, "line", LANDED_SCHEMA)
    parsers = get_column_parsers(fields)
    first_null_column = F.coalesce(*(F.when(F.isnull(name), name) for name in COLUMNS))
    typed = fields.withColumns(
        {"_text": F.struct(*parsers), "_empty": first_null_column}
    ).withColumns(parsers)

    first_unparseable_column = F.coalesce(
        *(
            F.when(F.isnotnull(f"_text.{name}") & F.isnull(name), name)
            for name in parsers
        )
    )
    checked = typed.withColumns(
        {
            "_unreadable": first_unparseable_column,
            "_whole": field_count(F.col("line")) == len(COLUMNS),
        }
    )
    status = (
        F.when(~F.col("_whole"), "wrong_field_count")
        .when(F.isnotnull("_unreadable"), "unreadable_value")
        .when(F.isnotnull("_empty"), "missing_value")
        .otherwise("accepted")
    )
    bad_column = F.when(F.col("_whole"), F.coalesce("_unreadable", "_empty"))
    return checked.select(
        *data_lines.columns,
        status.alias("verdict"),
        bad_column.alias("bad_column"),
        *COLUMNS,
    )


class ValidatedLoadResult(NamedTuple):
    """The accepted and quarantine tables written by a validated load."""

    accepted: DataFrame
    quarantine: DataFrame


def load_with_quarantine(
    data_lines: DataFrame, output_path: str
) -> ValidatedLoadResult:
    """Write valid lines as typed rows and quarantine invalid lines verbatim, with the rejection reason.

    The outputs are the ``outcome=accepted`` and ``outcome=quarantine`` partitions under ``output_path``, which must
    not exist yet. A single write produces both, so each line is parsed once and goes to exactly one of them.
    """
    is_accepted = F.col("verdict") == "accepted"
    routed = validate_lines(data_lines).withColumns(
        {name: F.when(is_accepted, F.col(name)) for name in COLUMNS}
        | {
            "line": F.when(~is_accepted, F.col("line")),
            "outcome": F.when(is_accepted, "accepted").otherwise("quarantine"),
        }
    )
    routed.write.partitionBy("outcome").parquet(output_path)

    stored = routed.sparkSession.read.schema(routed.schema).parquet(output_path)
    return ValidatedLoadResult(
        stored.filter(F.col("outcome") == "accepted").drop(
            "outcome", "line", "verdict", "bad_column"
        ),
        stored.filter(F.col("outcome") == "quarantine").drop("outcome", *COLUMNS),
    )


def compare_deliveries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two typed tables, classifying each release as ``added``, ``missing``, ``changed`` or ``same``.

    Both sides are aggregated to one row per release before the join.
    """

    def aggregate_by_release(typed: DataFrame, side: str) -> DataFrame:
        summary = F.struct(
            F.count("*").alias("rows"),
            *(F.sum(region).alias(region) for region in REGIONS),
        )
        return (
            typed.filter(all_not_null(*RELEASE_KEY))
            .groupBy(*RELEASE_KEY)
            .agg(summary.alias(side))
        )

    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "missing")
        .when(F.equal_null("old", "new"), "same")
        .otherwise("changed")
    )
    sides = ("old", "new")
    return (
        aggregate_by_release(old, "old")
        .join(aggregate_by_release(new, "new"), list(RELEASE_KEY), "full")
        .select(
            *RELEASE_KEY,
            status.alias("status"),
            *(
                F.coalesce(f"{side}.rows", F.lit(0)).alias(f"{side}_rows")
                for side in sides
            ),
            *(
                row_sum(f"{side}.{region}" for region in REGIONS).alias(f"{side}_total")
                for side in sides
            ),
        )
    )


def write_partitioned_by_year(raw: DataFrame, path: str) -> None:
    """Clean the raw rows and write them to a new table partitioned by release year."""
    write_partitioned(clean(raw), path, "year")


def reload_years(raw: DataFrame, path: str, since: int) -> DataFrame:
    """Overwrite the year partitions from ``since`` onward that have rows in ``raw``, and return the table."""
    sales = clean(raw)
    replace_partitions(sales.filter(since_year(F.col("year"), since)), path, "year")
    return sales.sparkSession.read.schema(sales.schema).parquet(path)
