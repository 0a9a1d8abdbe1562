"""Shared readers that load the sales table from a data directory as query input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.years import may_be_year
from playtally.plans.cleaning import apply_types, clean
from playtally.sources.dataset import landed_sales


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales with types applied, preserving the supplied rank, date and total."""
    return apply_types(landed_sales(spark, data_dir))


def read_repaired_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales with dates truncated to the year and totals recomputed."""
    return clean(landed_sales(spark, data_dir))


def read_repaired_sales_prefiltered(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    """Read repaired sales for ``year``, filtering at the scan before parsing. May include false positives."""
    return clean(landed_sales(spark, data_dir).filter(may_be_year(F.col("year"), year)))
