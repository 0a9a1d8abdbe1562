"""Queries for the typed and curated sales tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans import cleaning
from playtally.plans.cleansing import cleanse_catalog
from playtally.plans.curation import curate, compute_rank_shifts
from playtally.queries.inputs import read_repaired_sales, typed_sales
from playtally.schema import REGIONS, RELEASE_KEY
from playtally.sources.dataset import landed_sales
from playtally.sources.scratch import new_scratch_path, unique_name


def type_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the rank, year and sales columns; unparseable values become null."""
    return cast_decimals_to_double(typed_sales(spark, data_dir))


def curate_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with a recomputed total, a sequential rank and its four group totals."""
    return cast_decimals_to_double(curate(typed_sales(spark, data_dir)))


def curate_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table from rows whose eleven columns are all non-null and parseable."""
    return cast_decimals_to_double(
        curate(cleaning.drop_incomplete(typed_sales(spark, data_dir)))
    )


def deduplicate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by title and platform, keeping the row with the highest total and adding the original row count."""
    return cast_decimals_to_double(
        cleaning.deduplicate_by_release(read_repaired_sales(spark, data_dir))
    )


def rerank_with_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows by recomputed total and report the difference from the supplied rank."""
    return cast_decimals_to_double(
        compute_rank_shifts(read_repaired_sales(spark, data_dir))
    )


def repair_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing year from the title's other rows, and missing regional sales from the supplied total."""
    regions_filled = cleaning.fill_missing_regions(typed_sales(spark, data_dir))
    filled = cleaning.fill_missing_years(
        regions_filled.select(*RELEASE_KEY, "year", *REGIONS, "region_filled")
    )
    return cast_decimals_to_double(
        filled.select(*RELEASE_KEY, "year", *REGIONS, "year_filled", "region_filled")
    )


def cleanse_sales_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize labels, impute missing values, quarantine duplicate releases, then curate and write the rest."""
    cleansed = cleanse_catalog(
        landed_sales(spark, data_dir),
        unique_name("catalog"),
        new_scratch_path(spark, "cleansed"),
    )
    return cast_decimals_to_double(cleansed.catalog)
