"""Select the top k rows of a table or of each group without a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.ordering import Order, SortKey, ascending, sort_columns
from playtally.operators.ranking import global_rank
from playtally.operators.reshaping import filter_without_pushdown
from playtally.sources.sizing import collect_if_small


def top_k(df: DataFrame, order: Order, k: int | None) -> DataFrame:
    """Return the first ``k`` rows in ``order``, or all if ``k`` is None. Each task keeps only its local top k."""
    sorted_df = df.orderBy(*sort_columns(order))
    return sorted_df if k is None else sorted_df.limit(k)


def top_k_with_row_number(
    df: DataFrame, order: Order, k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows with their 1-based row number in ``output_col``."""
    return top_k(df, order, k).withColumn(
        output_col, F.row_number().over(Window.orderBy(*sort_columns(order)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``output_col``.

    Each task keeps at most ``k`` rows per group before the shuffle, so hot keys do not cause skew. Spark does
    this automatically up to ``windowGroupLimitThreshold``; for a larger ``k`` it is done explicitly here.
    """

    def limit_per_group(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_columns(order))
        return candidates_df.withColumn(output_col, F.row_number().over(window)).filter(
            F.col(output_col) <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", F.spark_partition_id()), [*group_cols, "_task"]
        ).drop("_task")
    return limit_per_group(df, group_cols)


def filter_top_k_candidates(
    df: DataFrame, key: SortKey, k: int, is_eligible: Column | None = None
) -> DataFrame:
    """Return all rows that sort before or tie with the ``k``-th eligible row on ``key`` alone.

    This costs an extra scan of that column, but the other columns are then computed only for these rows.
    """
    eligible_df = df if is_eligible is None else df.filter(is_eligible)
    top_rows = top_k(eligible_df.select(key.column), [key], k).collect()
    if not top_rows:
        return df.limit(0)
    value = F.col(key.column)
    threshold = F.lit(top_rows[-1][0])
    meets_threshold = value >= threshold if key.descending else value <= threshold
    return filter_without_pushdown(
        df,
        F.coalesce(meets_threshold, F.isnull(value if key.nulls_first else threshold)),
    )


def top_k_with_overall_rank(
    df: DataFrame,
    order: Order,
    is_eligible: Column,
    k: int,
    output_col: str,
    max_collect_rows: int = 10_000,
) -> DataFrame:
    """Return the top ``k`` eligible rows, each with its rank among *all* rows in ``output_col``.

    Only the rows from `filter_top_k_candidates` need ranking. There are usually few; if there are more
    than ``max_collect_rows``, this falls back to `global_rank`.
    """
    candidates_df = filter_top_k_candidates(df, order[0], k, is_eligible).withColumn(
        "_eligible", is_eligible
    )
    collected_df = collect_if_small(candidates_df, max_collect_rows)
    ranked_df = (
        global_rank(candidates_df, order, output_col)
        if collected_df is None
        else top_k_with_row_number(collected_df, order, max_collect_rows, output_col)
    )
    return top_k(
        ranked_df.filter("_eligible").drop("_eligible"), ascending(output_col), k
    )
