"""Count the items shared by each pair of categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.predicates import all_not_null


def category_overlap(df: DataFrame, item_col: str, category_col: str) -> DataFrame:
    """Return ``size_a``, ``size_b`` and ``shared`` for each category pair ``a < b`` with an item in common.

    Intended for many items and low-cardinality categories. Items are pre-aggregated by their set of
    categories, so pairs are exploded once per distinct set rather than per item or row.
    """
    category_sets_df = (
        df.filter(all_not_null(item_col, category_col))
        .groupBy(item_col)
        .agg(F.sort_array(F.collect_set(category_col)).alias("categories"))
        .groupBy("categories")
        .count()
    )
    categories_from_a = F.slice("categories", F.col("index") + 1, F.size("categories"))
    pair_counts_df = (
        category_sets_df.select("*", F.posexplode("categories").alias("index", "a"))
        .select("a", F.explode(categories_from_a).alias("b"), "count")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared"))
    )
    # A category's overlap with itself equals its size.
    category_size = F.max(F.when(F.col("a") == F.col("b"), F.col("shared")))
    size_cols = {
        f"size_{side}": category_size.over(Window.partitionBy(side))
        for side in ("a", "b")
    }
    return (
        pair_counts_df.withColumns(size_cols)
        .filter(F.col("a") != F.col("b"))
        .select("a", "b", *size_cols, "shared")
    )
