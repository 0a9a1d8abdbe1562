"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans import quality
from playtally.queries.inputs import read_repaired_sales, typed_sales
from playtally.sources.dataset import landed_sales


def column_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's types and its counts of missing and unparseable values."""
    return quality.build_schema_report(landed_sales(spark, data_dir))


def unreadable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unparseable rank, year or sales value with its column and row count."""
    return quality.count_unparseable_values(landed_sales(spark, data_dir))


def total_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose supplied total differs from the sum of their regional sales."""
    return cast_decimals_to_double(
        quality.find_total_mismatches(typed_sales(spark, data_dir))
    )


def titles_with_several_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with more than one release year."""
    return quality.find_multi_valued_keys(
        read_repaired_sales(spark, data_dir), "name", "year"
    )


def repeated_release_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (title, platform) keys, which cause double counting."""
    return cast_decimals_to_double(
        quality.find_duplicate_releases(landed_sales(spark, data_dir))
    )


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or spacing and therefore split a group's total."""
    return quality.find_spelling_variants(landed_sales(spark, data_dir))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each leaderboard's total against all parseable sales, showing the amount lost to null handling."""
    return cast_decimals_to_double(
        quality.reconcile_totals(read_repaired_sales(spark, data_dir))
    )
