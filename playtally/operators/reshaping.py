"""Reshaping and casting transformations that need no shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``dimensions`` into ``dimension`` and ``label`` columns so one scan can group by all of them."""
    return df.unpivot(list(id_cols), list(dimensions), "dimension", "label")


def expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Emit each row once per subset of ``dimensions``, with the others set to null. Preserves partitioning.

    ``level`` is a bitmask of the rolled-up dimensions, with the first dimension as the most significant bit.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    masked_dimensions = {
        dimension: F.when(F.getbit("level", F.lit(bit)) == 0, F.col(dimension))
        for bit, dimension in enumerate(reversed(dimensions))
    }
    return df.withColumn("level", levels).withColumns(masked_dimensions)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on expensive columns such as parsed sales.

    Spark would push a plain filter below the projection that computes those columns, evaluating them twice.
    Referencing the partition ID prevents the pushdown.
    """
    return (
        df.withColumn("_keep", F.when(F.spark_partition_id() >= 0, condition))
        .filter("_keep")
        .drop("_keep")
    )


def union_tables(tables: Mapping[str, DataFrame], output_col: str) -> DataFrame:
    """Union tables with matching columns, prepending each row's source table name as ``output_col``."""
    tagged_dfs = (
        df.select(F.lit(name).alias(output_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last, after all exact sums and comparisons."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: df[name].cast("double") for name in decimal_cols})
