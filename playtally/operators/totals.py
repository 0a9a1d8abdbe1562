"""Sums and counts per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.measures import group_total
from playtally.operators.joins import left_join
from playtally.operators.reshaping import unpivot_dimensions
from playtally.sources.scratch import materialize_each


def sum_by(df: DataFrame, keys: Sequence[str], aliases: Mapping[str, str]) -> DataFrame:
    """Sum and rename each column in ``aliases`` per key, including null keys. An all-null group sums to null."""
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(output_col) for column, output_col in aliases.items())
    )


def group_total_by(
    df: DataFrame, key: str, value_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the `group_total` per key. Null keys are not a real group and yield one row with a null total."""
    return df.groupBy(key).agg(
        F.when(F.isnotnull(key), group_total(value_cols)).alias(output_col)
    )


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the exact number of distinct non-null values of ``column`` per key."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(output_col))


def summarise_dimensions(
    df: DataFrame,
    dimensions: Sequence[str],
    input_cols: Sequence[str],
    *aggregates: Column
) -> dict[str, DataFrame]:
    """Compute ``aggregates`` of ``input_cols`` by each dimension in one scan, materializing a table per dimension."""
    aggregated_df = (
        unpivot_dimensions(df, dimensions, input_cols)
        .groupBy("dimension", "label")
        .agg(*aggregates)
    )
    tables = materialize_each(aggregated_df, "summaries", "dimension", dimensions)
    return {
        dimension: table.withColumnRenamed("label", dimension)
        for dimension, table in tables.items()
    }


def materialize_group_totals(
    df: DataFrame, output_cols: Mapping[str, str], value_cols: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize a table like `group_total_by` for each key in ``output_cols``, with group sizes in ``rows``."""
    total = F.when(F.isnotnull("label"), group_total(value_cols))
    tables = summarise_dimensions(
        df,
        list(output_cols),
        value_cols,
        total.alias("total"),
        F.count("*").alias("rows"),
    )
    return {
        key: table.withColumnRenamed("total", output_cols[key])
        for key, table in tables.items()
    }


def join_group_totals(
    df: DataFrame, totals: Mapping[str, DataFrame], rescan: bool = False
) -> DataFrame:
    """Join each `materialize_group_totals` table on its key. ``rescan`` applies only to the first `left_join`."""
    for key, table in totals.items():
        lookup_df = table.withColumnRenamed("rows", "_rows")
        df = left_join(df, lookup_df, [key], "_rows", stored=True, rescan=rescan).drop(
            "_rows"
        )
        rescan = False
    return df


def add_group_totals(
    df: DataFrame, output_cols: Mapping[str, str], value_cols: Sequence[str]
) -> DataFrame:
    """For each key in ``output_cols``, add the `group_total` of the row's group, or null if the key is null."""
    return join_group_totals(df, materialize_group_totals(df, output_cols, value_cols))
