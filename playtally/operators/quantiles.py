"""Exact medians and approximate percentile ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.arrays import number_array


def weighted_median(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
    *aggregates: Column
) -> DataFrame:
    """Compute the exact median per key from a histogram with one row per key and non-null value.

    For an even count, the two middle values are averaged. Only a group's distinct values are sorted, regardless
    of the underlying row count. Additional ``aggregates`` over the histogram need no extra shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_weight = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_weight = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative_df = histogram_df.withColumn(
        "_past_middle", 2 * cumulative_weight - total_weight
    )
    lower = F.min(F.when(F.col("_past_middle") >= 0, F.col(value_col)))
    upper = F.min(F.when(F.col("_past_middle") > 0, F.col(value_col)))
    return cumulative_df.groupBy(*keys).agg(
        ((lower + upper) / 2).alias(output_col), *aggregates
    )


def with_share_above(
    df: DataFrame, value_col: str, output_col: str, depth: int = 9
) -> DataFrame:
    """Add the estimated fraction of non-null values that are strictly greater than each row's value.

    Computes ``2 ** depth - 1`` evenly spaced approximate quantiles in one pass, then buckets each row by
    binary search. The error is below ``2 / 2 ** depth``, the estimate never increases with the value, and no
    rows are shuffled.
    """
    num_buckets = 2**depth
    value = F.col(value_col).cast("double")
    probabilities = number_array(
        (i / num_buckets for i in range(1, num_buckets)), "double"
    )
    quantiles = df.agg(
        F.percentile_approx(value, probabilities, 4 * num_buckets)
    ).first()[0]
    boundaries = number_array(quantiles or [], "double")
    bucket_index = F.col("_passed")

    bucketed_df = df.withColumn("_passed", F.lit(0))
    for level in reversed(range(depth)):
        stride = 2**level
        increment = F.when(
            F.get(boundaries, bucket_index + (stride - 1)) <= value, stride
        ).otherwise(0)
        bucketed_df = bucketed_df.withColumn("_passed", bucket_index + increment)
    return bucketed_df.withColumn(
        output_col, F.when(F.isnotnull(value_col), 1 - bucket_index / (num_buckets - 1))
    ).drop("_passed")
