"""Row numbers, running totals and lag/lead values for tables and groups too large for one task.

Rows are sorted into range partitions (``_slice``) and materialized once. Each partition is then processed
independently and adjusted using summaries of the others. Materializing fixes the partition boundaries, so
recomputation after an executor failure cannot change them between counting and numbering the rows.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from playtally.functions.arrays import number_array
from playtally.operators.joins import MAX_HOT_KEYS, top_hot_keys
from playtally.operators.ordering import Order, ascending, sort_columns
from playtally.operators.packing import Packing
from playtally.sources.scratch import materialize
from playtally.sources.sizing import collect_if_small

# Row count at which a group is range-partitioned instead of processed with a regular window.
LARGE_GROUP_ROWS = 10_000


def global_rank(
    df: DataFrame, order: Order, output_col: str, packing: Packing | None = None
) -> DataFrame:
    """Number all rows 1 to n in ``order`` as the bigint ``output_col``. Tied rows get consecutive numbers.

    If ``packing`` is given, the rows are unpacked after the shuffle.
    """
    partitioned_df = _sort_into_partitions(df, order, packing)
    return partitioned_df.withColumn(
        output_col, _global_position(_summarise_partitions(partitioned_df))
    ).drop("_slice", "_row")


def running_total(
    df: DataFrame,
    order: Order,
    value_col: str,
    position_col: str,
    running_total_col: str,
    grand_total_col: str,
) -> DataFrame:
    """Add each row's position in ``order``, the running total of ``value_col`` and its grand total.

    Null values count as zero.
    """
    partitioned_df = _sort_into_partitions(df, order)
    sum_expr = F.sum(F.coalesce(value_col, F.lit(0)))
    summaries = _summarise_partitions(partitioned_df, sum_expr.alias("amount"))
    *offsets, total = accumulate((summary.amount for summary in summaries), initial=0)

    sum_type = partitioned_df.select(sum_expr).dtypes[0][1]
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        position_col: _global_position(summaries),
        running_total_col: _value_for_partition(summaries, offsets, sum_type)
        + sum_expr.over(running_window),
        grand_total_col: F.lit(str(total)).cast(sum_type),
    }
    return partitioned_df.withColumns(columns).drop("_slice", "_row")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_cols: Sequence[str],
    source: DataFrame | None = None,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add each row's ``ordinal`` and its ``previous`` and ``next`` row within each group of non-null ``keys``.

    ``previous`` and ``next`` are structs of ``value_cols``, null at the group boundaries. ``source`` is a
    cheaper DataFrame to scan for hot keys; it only affects load balancing.
    """
    keys = list(keys)
    group_sizes_df = (df if source is None else source).groupBy(*keys).count()
    hot_keys_df = collect_if_small(
        top_hot_keys(group_sizes_df, "count", large_group_rows), MAX_HOT_KEYS
    )
    if hot_keys_df.isEmpty():
        return _neighbours_by_window(df, keys, order, value_cols)
    small_groups_df = df.join(F.broadcast(hot_keys_df), keys, "left_anti").select(
        *df.columns
    )
    large_groups_df = df.join(F.broadcast(hot_keys_df), keys, "left_semi")
    return _neighbours_by_window(small_groups_df, keys, order, value_cols).unionByName(
        _neighbours_by_partitions(large_groups_df, keys, order, value_cols)
    )


def _neighbours_by_window(
    df: DataFrame, keys: list[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    value_struct = F.struct(*value_cols)
    return df.withColumns(
        {
            "ordinal": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(value_struct).over(window),
            "next": F.lead(value_struct).over(window),
        }
    )


def _neighbours_by_partitions(
    df: DataFrame, keys: list[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    partitioned_df = _sort_into_partitions(df, [*ascending(*keys), *order])
    segment_keys = [*keys, "_slice"]
    value_struct = F.struct(*value_cols)
    segments_df = partitioned_df.groupBy(*segment_keys).agg(
        F.count("*").alias("_rows"),
        F.min_by(value_struct, "_row").alias("_first"),
        F.max_by(value_struct, "_row").alias("_last"),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries_df = segments_df.select(
        *segment_keys,
        (F.sum("_rows").over(window) - F.col("_rows")).alias("_rows_before"),
        F.lag("_last").over(window).alias("_before"),
        F.lead("_first").over(window).alias("_after"),
    )
    # Safe to broadcast: sorted groups are contiguous, so there are fewer segments than large groups plus partitions.
    joined_df = _neighbours_by_window(
        partitioned_df, segment_keys, ascending("_row"), value_cols
    ).join(F.broadcast(boundaries_df), segment_keys)
    return joined_df.select(
        *df.columns,
        (F.col("ordinal") + F.col("_rows_before")).alias("ordinal"),
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("next", "_after").alias("next"),
    )


def _sort_into_partitions(
    df: DataFrame, order: Order, packing: Packing | None = None
) -> DataFrame:
    # Use the input partition ID as the last sort key so a large run of tied rows can span several range
    # partitions. A random salt would also do that, but is not deterministic across task retries.
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    if packing is None:
        sorted_df = tagged_df.orderBy(*sort_columns(order), "_origin")
    else:
        partitioned_df = tagged_df.repartitionByRange(
            packing.lead, *sort_columns(order, packing.range_keys), "_origin"
        )
        unpacked_df = packing.unpack(partitioned_df.withColumn("_lead", packing.lead))
        sorted_df = unpacked_df.sortWithinPartitions(
            "_lead", *sort_columns(order), "_origin"
        ).drop("_lead")
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(
        sorted_df.withColumns(id_cols).drop("_origin"), "sorted", compression="zstd"
    )


def _summarise_partitions(partitioned_df: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one summary per non-empty partition, in order. The shuffle partition count bounds the result size."""
    summaries_df = partitioned_df.groupBy(F.col("_slice").alias("number")).agg(
        F.count("*").alias("rows"), F.min("_row").alias("first_row"), *aggregates
    )
    return sorted(summaries_df.collect(), key=lambda summary: summary.number)


def _global_position(summaries: list[Row]) -> Column:
    starts = accumulate((summary.rows for summary in summaries), initial=1)
    offsets = [start - summary.first_row for summary, start in zip(summaries, starts)]
    return F.col("_row") + _value_for_partition(summaries, offsets, "bigint")


def _value_for_partition(summaries: list[Row], values: list, value_type: str) -> Column:
    """Look up the entry in ``values`` for each row's partition."""
    values_by_partition = {
        summary.number: value for summary, value in zip(summaries, values)
    }
    dense_values = (
        values_by_partition.get(i, 0)
        for i in range(max(values_by_partition, default=0) + 1)
    )
    return F.get(number_array(dense_values, value_type), F.col("_slice"))
