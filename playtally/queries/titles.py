"""Queries that group titles by spelling variant and franchise."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans import reports, titles
from playtally.queries.inputs import read_repaired_sales
from playtally.sources.dataset import landed_sales, read_title_translations


def title_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each name, including variants and misspellings, to its canonical title."""
    return titles.cluster_name_variants(landed_sales(spark, data_dir))


def top_titles_merged_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling titles after canonicalizing name variants and misspellings."""
    return cast_decimals_to_double(
        reports.leaderboard(
            titles.canonicalize_names(read_repaired_sales(spark, data_dir)), "name"
        )
    )


def franchise_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank franchises by all-time sales, including sequels, editions, bundles and translated titles."""
    sales = read_repaired_sales(spark, data_dir)
    return cast_decimals_to_double(
        titles.franchise_leaderboard(sales, read_title_translations(spark, data_dir))
    )
