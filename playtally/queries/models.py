"""Queries that fit statistical models to the sales table."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import hits, regional_sales
from playtally.models.platform_lift import platform_lift
from playtally.models.release_year import estimate_years
from playtally.models.taste import taste_clusters
from playtally.operators.reshaping import cast_decimals_to_double
from playtally.queries.inputs import read_repaired_sales, typed_sales
from playtally.schema import LABELS

# Backtests train on releases before this year and use the rest as the test set.
SPLIT_YEAR = 2010


def platform_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's sales lift, controlling for title."""
    return platform_lift(read_repaired_sales(spark, data_dir))


def regional_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into four segments by regional sales mix."""
    return taste_clusters(typed_sales(spark, data_dir))


def estimate_eu_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted European sales for each release from 2010 onward."""
    return cast_decimals_to_double(
        regional_sales.backtest(
            read_repaired_sales(spark, data_dir), "eu_sales", SPLIT_YEAR
        )
    )


def estimate_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a release year for every row so that undated rows can be included in yearly reports."""
    return estimate_years(typed_sales(spark, data_dir).select(*LABELS, "year")).drop(
        "year"
    )


def predict_million_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each release from 2010 onward sells a million copies, with the actual outcome."""
    return hits.backtest(read_repaired_sales(spark, data_dir), SPLIT_YEAR)
