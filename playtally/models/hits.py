"""Predict the probability that a release becomes a hit from its platform, genre and publisher.

The model is naive Bayes. Each category shifts the base log-odds by the difference between its own log-odds
and the base. Categories with few releases are smoothed towards the pooled rate of all rare categories, because
an unknown publisher performs like other small publishers rather than the whole market. Null and unseen
categories use that pooled rate.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.years import since_year
from playtally.operators.joins import left_join
from playtally.operators.reshaping import filter_without_pushdown, union_tables
from playtally.operators.totals import summarise_dimensions

FEATURES = ("platform", "genre", "publisher")
# A category with fewer releases than this is rare, and the prior outweighs its observed rate.
_PRIOR_RELEASES = 20


def _smoothed_hit_rate(
    hits: Column | int, releases: Column | int, prior: float
) -> Column | float:
    return (hits + _PRIOR_RELEASES * prior) / (releases + _PRIOR_RELEASES)


def _log_odds(rate: Column) -> Column:
    return F.log(rate) - F.log1p(-rate)


@dataclass(frozen=True)
class HitModel:
    """The overall hit rate and, for each feature, a materialized table of ``hits`` and ``releases`` by category.

    ``rare_rates`` holds the pooled hit rate of each feature's rare categories. The tables stay distributed
    because the number of publishers grows with the data.
    """

    base_rate: float
    rare_rates: Mapping[str, float]
    records: Mapping[str, DataFrame]

    def predict(self, releases: DataFrame) -> DataFrame:
        """Add a ``hit_probability`` column."""
        base_log_odds = _log_odds(F.lit(self.base_rate))
        scored = releases.withColumn("_log_odds", base_log_odds)
        for feature, counts in self.records.items():
            prior = self.rare_rates[feature]
            rates = counts.select(
                feature,
                _smoothed_hit_rate(F.col("hits"), F.col("releases"), prior).alias(
                    "_rate"
                ),
            )
            log_odds = (
                F.col("_log_odds")
                + _log_odds(F.coalesce("_rate", F.lit(prior)))
                - base_log_odds
            )
            scored = (
                left_join(scored, rates, [feature], stored=True)
                .withColumn("_log_odds", log_odds)
                .drop("_rate")
            )
        return scored.withColumn(
            "hit_probability", 1 / (1 + F.exp(-F.col("_log_odds")))
        ).drop("_log_odds")


def fit(history: DataFrame) -> HitModel:
    """Fit the model on rows with a non-null ``is_hit``, in a single scan."""
    aggregates = F.count_if("is_hit").alias("hits"), F.count("is_hit").alias("releases")
    counts_by_feature = summarise_dimensions(history, FEATURES, ["is_hit"], *aggregates)
    pooled_counts = (
        union_tables(
            {
                feature: counts.drop(feature)
                for feature, counts in counts_by_feature.items()
            },
            "feature",
        )
        .groupBy("feature", (F.col("releases") < _PRIOR_RELEASES).alias("is_rare"))
        .agg(F.sum("hits").alias("hits"), F.sum("releases").alias("releases"))
        .collect()
    )
    # Each feature's pooled counts cover every row exactly once, so any one feature gives the overall totals.
    totals = [row for row in pooled_counts if row.feature == FEATURES[0]]
    base_rate = (sum(row.hits for row in totals) + 1) / (
        sum(row.releases for row in totals) + 2
    )
    rare_rates = {
        row.feature: _smoothed_hit_rate(row.hits, row.releases, base_rate)
        for row in pooled_counts
        if row.is_rare
    }
    return HitModel(
        base_rate, dict.fromkeys(FEATURES, base_rate) | rare_rates, counts_by_feature
    )


def backtest(sales: DataFrame, split_year: int, hit_threshold: float = 1) -> DataFrame:
    """Train on releases before ``split_year`` and score those from then on. A hit sells at least ``hit_threshold``."""
    releases = sales.select(
        "name",
        *FEATURES,
        "year",
        (F.col("global_sales") >= hit_threshold).alias("is_hit")
    )
    is_recent = since_year(F.col("year"), split_year)
    return fit(releases.filter(~is_recent)).predict(
        filter_without_pushdown(releases.filter(is_recent), F.isnotnull("is_hit"))
    )
