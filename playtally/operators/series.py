"""Convert finished reports to chart series. Reports are meant for display, so inputs are assumed to be small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.measures import ratio
from playtally.operators.ordering import Order, ascending, sort_columns


def bar_series(report_df: DataFrame, order: Order) -> DataFrame:
    """Prepend each row's 1-based ``position`` on the chart axis."""
    return report_df.select(
        F.row_number().over(Window.orderBy(*sort_columns(order))).alias("position"), "*"
    )


def share_of_total(report_df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Sum values by label into pie slices. Each ``share`` is relative to the report total, not the whole market."""
    slices_df = report_df.groupBy(F.col(label_col).alias("label")).agg(
        F.sum(value_col).alias("value")
    )
    return slices_df.withColumn(
        "share", ratio(F.col("value"), F.sum("value").over(Window.partitionBy()))
    )


def line_series(report_df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Return points numbered in time order. Rows with a null time are dropped, and gaps are not filled."""
    points_df = report_df.filter(F.isnotnull(time_col)).select(
        time_col, F.col(value_col).cast("double").alias("value")
    )
    return bar_series(points_df, ascending(time_col))
