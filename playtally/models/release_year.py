"""Estimate a release's year from its categorical attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import left_join
from playtally.operators.quantiles import weighted_median
from playtally.operators.totals import sum_by
from playtally.sources.scratch import materialize

# Grouping keys, most specific first. Platform is the best predictor, as each is only sold for a few years.
PEER_GROUPS = (("platform", "genre"), ("platform",))


def estimate_years(
    sales: DataFrame,
    peer_groups: Sequence[Sequence[str]] = PEER_GROUPS,
    min_peers: int = 20,
) -> DataFrame:
    """Add ``known_year`` and ``estimated_year``, the median known year of the row's most specific peer group.

    A group with fewer than ``min_peers`` dated rows falls back to the next one. The last group needs only one
    dated row, and the final fallback is the global median. The median minimises absolute error and is
    robust to outliers.
    """
    df = sales.withColumn("known_year", F.year("year"))
    group_cols = dict.fromkeys(key for keys in peer_groups for key in keys)
    counts = materialize(df.groupBy(*group_cols, "known_year").count(), "years").filter(
        F.isnotnull("known_year")
    )

    median_cols = [f"_guess_{level}" for level in range(len(peer_groups))]
    joined = df
    for column, keys in zip(median_cols, peer_groups):
        medians = _median_years(counts, keys).filter(
            F.col("peers") >= (1 if column == median_cols[-1] else min_peers)
        )
        joined = left_join(
            joined, medians.select(*keys, F.col("median").alias(column)), keys
        )
    global_median = _median_years(counts, []).select("median").scalar()
    return joined.withColumn(
        "estimated_year", F.coalesce(*median_cols, global_median).cast("int")
    ).drop(*median_cols)


def _median_years(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    histogram = sum_by(counts, [*keys, "known_year"], {"count": "count"})
    return weighted_median(
        histogram, keys, "known_year", "count", "median", F.sum("count").alias("peers")
    )
