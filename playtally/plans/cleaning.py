"""Parse raw string columns into typed rows and repair their values."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playtally.functions.measures import row_sum_skip_nulls, row_sum
from playtally.functions.parsing import to_date, to_decimal, to_int
from playtally.functions.predicates import all_not_null
from playtally.functions.years import truncate_to_year
from playtally.operators.joins import left_join
from playtally.operators.ordering import descending_by
from playtally.operators.reshaping import filter_without_pushdown
from playtally.operators.sieve import split_by_bloom_filter
from playtally.operators.top import top_k_per_group
from playtally.schema import COLUMNS, MEASURES, REGIONS, RELEASE_KEY, SALES_TYPE
from playtally.sources.scratch import materialize


def get_column_parsers(
    raw_df: DataFrame, sales_type: DecimalType = SALES_TYPE
) -> dict[str, Column]:
    """Return the parsing expression for each rank, year and sales column in ``raw_df``."""
    parsers = _build_all_parsers(raw_df.sparkSession.sparkContext, sales_type)
    return {name: parser for name, parser in parsers.items() if name in raw_df.columns}


@lru_cache(maxsize=4)
def _build_all_parsers(_: SparkContext, sales_type: DecimalType) -> dict[str, Column]:
    """Build the parsing expressions. Cached per Spark application because this takes over a thousand JVM calls."""
    sales_parsers = {
        measure: to_decimal(F.col(measure), sales_type) for measure in MEASURES
    }
    return {
        "rank": to_int(F.col("rank")),
        "year": to_date(F.col("year")),
    } | sales_parsers


def apply_types(raw_df: DataFrame, sales_type: DecimalType = SALES_TYPE) -> DataFrame:
    """Parse rank, year and sales from strings. Unparseable values become null; no rows are dropped.

    Columns that still have their file header names, such as ``NA_Sales``, are renamed to lower case.
    Not all eleven schema columns are required, and extra columns pass through.
    """
    renamed_df = raw_df.toDF(
        *(name.lower() if name.lower() in COLUMNS else name for name in raw_df.columns)
    )
    return renamed_df.withColumns(get_column_parsers(renamed_df, sales_type))


def drop_incomplete(typed_df: DataFrame) -> DataFrame:
    """Drop rows with a null in any of the eleven schema columns."""
    return filter_without_pushdown(typed_df, all_not_null(*COLUMNS))


def repair_year_and_total(typed_df: DataFrame) -> DataFrame:
    """Truncate ``year`` to 1 January and replace the often inaccurate supplied total with the sum of the regions."""
    return typed_df.withColumns(
        {"year": truncate_to_year(F.col("year")), "global_sales": row_sum(REGIONS)}
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Parse and repair raw rows, producing the input most reports expect."""
    return repair_year_and_total(apply_types(raw_df))


def deduplicate_by_release(
    repaired_df: DataFrame, *extra_tiebreakers: str, rescan: bool = False
) -> DataFrame:
    """Keep the row with the highest total for each release. Lifetime sales are cumulative, so it is the latest.

    Ties are broken by the remaining columns in order. Rows with a null in the release key cannot be identified as
    duplicates and are all kept. ``row_count`` is the number of input rows each row represents, including itself.

    Set ``rescan`` if the input is cheap to read again. Most releases with a single row then skip the shuffle.
    """
    has_release_key = all_not_null(*RELEASE_KEY)
    if rescan:
        duplicate_keys_df = (
            repaired_df.filter(has_release_key)
            .groupBy(*RELEASE_KEY)
            .count()
            .filter("count > 1")
        )
        candidates_df, unique_df = split_by_bloom_filter(
            repaired_df,
            materialize(duplicate_keys_df, "repeated"),
            *RELEASE_KEY,
            reused=True,
        )
        deduplicated_df = materialize(
            deduplicate_by_release(candidates_df, *extra_tiebreakers), "chosen"
        )
        return unique_df.withColumn("row_count", F.lit(1)).unionByName(deduplicated_df)
    latest_first = descending_by(
        "global_sales",
        "rank",
        "year",
        "genre",
        "publisher",
        *REGIONS,
        *extra_tiebreakers,
    )
    latest_df = top_k_per_group(
        repaired_df.filter(has_release_key), RELEASE_KEY, latest_first, 1, "_place"
    )
    counts_df = repaired_df.groupBy(*RELEASE_KEY).agg(F.count("*").alias("row_count"))
    null_key_df = repaired_df.filter(~has_release_key).withColumn("row_count", F.lit(1))
    return null_key_df.unionByName(
        latest_df.drop("_place").join(counts_df, list(RELEASE_KEY))
    )


def fill_missing_regions(typed_df: DataFrame) -> DataFrame:
    """Impute a row's only null region from its supplied total, unless the result would be negative.

    Adds the ``region_filled`` flag.
    """
    null_count = row_sum(F.isnull(region).cast("int") for region in REGIONS)
    residual = F.col("global_sales") - row_sum_skip_nulls(REGIONS)
    residual_df = typed_df.withColumn(
        "_rest", F.when((null_count == 1) & (residual >= 0), residual)
    )
    filled_cols = {region: F.coalesce(region, "_rest") for region in REGIONS}
    return residual_df.withColumns(
        filled_cols | {"region_filled": F.isnotnull("_rest")}
    ).drop("_rest")


def fill_missing_years(typed_df: DataFrame, rescan: bool = False) -> DataFrame:
    """Impute null years with the title's most frequent year, choosing the earliest on a tie.

    Truncates years to 1 January and adds the ``year_filled`` flag. Only rows with a null year are joined.

    Set ``rescan`` if the input is cheap to read again. Years are then counted only for titles that may need them,
    and the imputed rows are materialized so the result is also cheap to read again.
    """
    df = typed_df.withColumn("year", truncate_to_year(F.col("year")))
    dated_df = df.filter(F.isnotnull("year"))
    undated_df = df.filter(F.isnull("year"))
    if rescan:
        undated_df = materialize(undated_df, "undated")
    candidates_df = (
        split_by_bloom_filter(dated_df, undated_df, "name")[0] if rescan else dated_df
    )
    # Years are below 10,000, so a single score ranks by highest count and then by earliest year.
    score = F.col("count") * 10_000 - F.year("year")
    mode_year_df = (
        candidates_df.groupBy("name", "year")
        .count()
        .groupBy("name")
        .agg(F.max_by("year", score).alias("year"))
    )
    filled_df = left_join(undated_df.drop("year"), mode_year_df, ["name"]).withColumn(
        "year_filled", F.isnotnull("year")
    )
    filled_df = materialize(filled_df, "filled") if rescan else filled_df
    return dated_df.withColumn("year_filled", F.lit(False)).unionByName(filled_df)
