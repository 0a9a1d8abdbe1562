"""Readers for the Parquet tables in a sales data directory. Explicit schemas avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession

from playtally.schema import (
    LANDED_SCHEMA,
    LINE_SCHEMA,
    PALETTE_SCHEMA,
    REVISION_SCHEMA,
    TRANSLATION_SCHEMA,
)
from playtally.sources import storage


def landed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales table, which has eleven string columns and no primary key."""
    return spark.read.schema(LANDED_SCHEMA).parquet(
        f"{data_dir}/game_sales_raw.parquet"
    )


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a newer delivery of the sales data, archived as one row per CSV line."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/game_csv_lines.parquet")


def revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of release upserts and deletes. Rows with the same ``revision_id`` are duplicates."""
    return spark.read.schema(REVISION_SCHEMA).parquet(
        f"{data_dir}/game_sales_revisions.parquet"
    )


def read_platform_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chart colour lookup table, which has one row per platform."""
    return spark.read.schema(PALETTE_SCHEMA).parquet(
        f"{data_dir}/platform_colors.parquet"
    )


def read_title_translations(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the mapping from localized titles to original names, or return None if the table does not exist."""
    path = f"{data_dir}/title_translations.parquet"
    return (
        spark.read.schema(TRANSLATION_SCHEMA).parquet(path)
        if storage.exists(spark, path)
        else None
    )
