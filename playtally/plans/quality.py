"""Data quality checks that find issues in the raw data and measure their impact on the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.labels import normalize_label
from playtally.functions.measures import group_total, row_sum_skip_nulls, row_sum
from playtally.functions.predicates import all_not_null
from playtally.operators.joins import left_join
from playtally.operators.reshaping import unpivot_dimensions, filter_without_pushdown
from playtally.plans.cleaning import clean, get_column_parsers
from playtally.schema import (
    COLUMNS,
    LABELS,
    MEASURES,
    PUBLISHED_SCHEMA,
    REGIONS,
    RELEASE_KEY,
)


def build_schema_report(raw: DataFrame) -> DataFrame:
    """Return each column's source and target types, with counts of rows, nulls and parse failures."""
    source_types = dict(raw.dtypes)
    parsers = get_column_parsers(raw)
    row_count = F.count("*")
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(source_types[field.name]).alias("source_type"),
            F.lit(field.dataType.simpleString()).alias("target_type"),
            row_count.alias("row_count"),
            (row_count - F.count(field.name)).alias("null_count"),
            (F.count(field.name) - F.count(parsers.get(field.name, field.name))).alias(
                "failed_count"
            ),
        )
        for field in PUBLISHED_SCHEMA
    ]
    return raw.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def count_unparseable_values(raw: DataFrame) -> DataFrame:
    """Return each non-null raw value that parses to null, with its ``column_name`` and ``row_count``."""
    unparseable = {
        name: F.when(F.isnull(parsed), F.col(name))
        for name, parsed in get_column_parsers(raw).items()
    }
    values = raw.withColumns(unparseable).unpivot(
        [], list(unparseable), "column_name", "text"
    )
    return (
        values.filter(F.isnotnull("text"))
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("row_count"))
    )


def find_total_mismatches(typed: DataFrame, tolerance: float = 0) -> DataFrame:
    """Return rows where the source total and regional sum differ by more than ``tolerance``, or only one is null."""
    supplied = F.col("supplied_total")
    recomputed = F.col("recomputed_total")
    compared = typed.select(
        "rank",
        *RELEASE_KEY,
        F.col("global_sales").alias("supplied_total"),
        row_sum(REGIONS).alias("recomputed_total"),
    ).withColumn("difference", supplied - recomputed)
    is_null_mismatch = F.isnull(supplied) != F.isnull(recomputed)
    return filter_without_pushdown(
        compared, F.coalesce(F.abs("difference") > tolerance, is_null_mismatch)
    )


def find_multi_valued_keys(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return non-null keys with more than one distinct ``attribute`` value, with the value count, min and max."""
    distinct_pairs = df.filter(F.isnotnull(key)).select(key, attribute).distinct()
    return (
        distinct_pairs.groupBy(key)
        .agg(
            F.count(attribute).alias(f"{attribute}_count"),
            F.min(attribute).alias(f"first_{attribute}"),
            F.max(attribute).alias(f"last_{attribute}"),
        )
        .filter(F.col(f"{attribute}_count") > 1)
    )


def find_duplicate_releases(raw: DataFrame) -> DataFrame:
    """Return duplicate releases with their row count, distinct row count, and minimum and maximum totals."""
    versions = raw.filter(all_not_null(*RELEASE_KEY)).groupBy(*COLUMNS).count()
    return (
        clean(versions)
        .groupBy(*RELEASE_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("global_sales").alias("min_total"),
            F.max("global_sales").alias("max_total"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_spelling_variants(
    df: DataFrame, dimensions: Sequence[str] = LABELS
) -> DataFrame:
    """Return labels that differ from another only in case or whitespace, each with the most frequent spelling."""
    spellings = (
        unpivot_dimensions(df, dimensions)
        .filter(F.isnotnull("label"))
        .groupBy("dimension", "label")
        .agg(
            normalize_label(F.col("label")).alias("folded"),
            F.count("*").alias("row_count"),
        )
    )
    group_keys = ["folded", "dimension"]
    variant_groups = (
        spellings.groupBy(*group_keys)
        .agg(
            F.count("*").alias("spellings"),
            F.min_by("label", F.struct(-F.col("row_count"), "label")).alias(
                "usual_label"
            ),
        )
        .filter(F.col("spellings") > 1)
    )
    joined = left_join(spellings, variant_groups, group_keys, rows_per_key="spellings")
    return joined.filter(F.isnotnull("spellings")).drop("spellings")


def reconcile_totals(sales: DataFrame, dimensions: Sequence[str] = LABELS) -> DataFrame:
    """Split all parsed sales into the amounts included in and excluded from each dimension's leaderboard.

    Sales are *unlabelled* if their label is null, and *voided* if any region is null across their entire
    group. ``complete_row_sales`` is the amount counted by reports that sum row totals.
    """
    label_totals = (
        unpivot_dimensions(sales, dimensions, MEASURES)
        .groupBy("dimension", "label")
        .agg(
            F.sum(row_sum_skip_nulls(REGIONS)).alias("readable"),
            F.isnotnull(group_total(REGIONS)).alias("has_total"),
            F.sum("global_sales").alias("global_sales"),
        )
    )
    # Placeholders do not affect the sums, but guarantee one output row per dimension even for an empty table.
    placeholders = sales.sparkSession.range(1).select(
        F.explode(F.lit(list(dimensions))).alias("dimension")
    )

    parsed_sales = F.col("readable")
    has_label = F.isnotnull("label")
    has_total = F.col("has_total")

    def sum_or_zero(amount: Column, output_col: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).alias(output_col)

    return (
        label_totals.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            sum_or_zero(parsed_sales, "all_sales"),
            sum_or_zero(F.when(has_label & has_total, parsed_sales), "reported_sales"),
            sum_or_zero(F.when(~has_label, parsed_sales), "unlabelled_sales"),
            sum_or_zero(F.when(has_label & ~has_total, parsed_sales), "voided_sales"),
            sum_or_zero(F.col("global_sales"), "complete_row_sales"),
        )
    )
