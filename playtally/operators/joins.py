"""Many-to-one joins that handle data skew caused by hot or null join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.predicates import all_of, all_not_null
from playtally.operators.sieve import split_by_bloom_filter
from playtally.sources.scratch import materialize
from playtally.sources.sizing import collect_if_small, fits_broadcast

# Maximum number of keys to broadcast. Any key beyond the limit has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# A key with fewer rows than this cannot cause a straggler task.
MIN_HOT_ROWS = 1_000
_SAMPLE_FRACTION = 0.01


def left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_key: str | None = None,
    stored: bool = False,
    rescan: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must have one row per key. Null keys never match.

    A small lookup is broadcast. Otherwise only its hot-key entries are broadcast, and rows with those keys
    are salted to spread them across the shuffle join that handles the other keys. The first join key must be
    a string or a bigint.

    ``rows_per_key`` names a column of ``lookup`` that holds each key's row count. Without it, hot keys are
    detected by sampling ``rows``. The choice of hot keys affects only partition balance, never the result.

    Spark can only estimate the size of a computed lookup, so one that appears large is materialized first to
    get its actual size. Set ``stored`` to skip this when the lookup is read directly from files.

    Set ``rescan`` if ``rows`` is cheap to scan twice. Rows resolved by the broadcast then skip the shuffle.
    """
    keys = list(keys)
    value_cols = [column for column in lookup.columns if column not in keys]
    lookup = lookup.filter(all_not_null(*keys))
    if not (fits_broadcast(lookup) or fits_broadcast(rows)):
        lookup = lookup if stored else materialize(lookup, "lookup")
        if not fits_broadcast(lookup):
            skew_join = _split_skew_join if rescan else _salted_skew_join
            return skew_join(
                rows,
                lookup,
                _build_hot_lookup(rows, lookup, keys, rows_per_key),
                keys,
                value_cols,
            )
    return rows.join(lookup, keys, "left").select(*rows.columns, *value_cols)


def sparse_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `left_join` on a materialized ``lookup`` that few rows match. Rows are read twice; most skip the shuffle."""
    if fits_broadcast(lookup):
        return left_join(rows, lookup, keys, stored=True)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, *keys, reused=True)
    return left_join(candidates, lookup, keys, stored=True).unionByName(
        unmatched, allowMissingColumns=True
    )


def anti_join(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str], rescan: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``excluded``. Rows with a null key are kept.

    Set ``rescan`` if ``rows`` is cheap to scan twice. Most retained rows then skip the shuffle.
    """
    flags = excluded.select(*keys).distinct().withColumn("_unwanted", F.lit(True))
    flagged = (
        sparse_left_join(rows, materialize(flags, "unwanted"), keys)
        if rescan
        else left_join(rows, flags, keys)
    )
    return flagged.filter(F.isnull("_unwanted")).drop("_unwanted")


def attach_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row. Rows with a null key get nulls.

    A window function would process each group in a single task, so this aggregates before the shuffle and
    joins the results back. ``source`` is the DataFrame to aggregate and defaults to ``rows``.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = (
        (rows if source is None else source)
        .groupBy(*keys)
        .agg(*agg_exprs, F.count("*").alias("_rows"))
    )
    return left_join(rows, aggregated, keys, rows_per_key="_rows").drop("_rows")


def top_hot_keys(
    key_counts: DataFrame, count_col: str, min_count: float, *tiebreakers: str
) -> DataFrame:
    """Return the top keys whose ``count_col`` is at least ``min_count``, capped so that they can be broadcast."""
    return (
        key_counts.filter(F.col(count_col) >= min_count)
        .orderBy(F.desc(count_col), *tiebreakers)
        .limit(MAX_HOT_KEYS)
    )


def sample_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detect hot keys from a sample. The result is collected so that every use sees the same keys."""
    counts = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=1).groupBy(*keys).count()
    return collect_if_small(
        top_hot_keys(counts, "count", MIN_HOT_ROWS * _SAMPLE_FRACTION).select(*keys),
        MAX_HOT_KEYS,
    )


def _build_hot_lookup(
    rows: DataFrame, lookup: DataFrame, keys: list[str], rows_per_key: str | None
) -> DataFrame:
    """Return one row per hot key, with nulls if it is missing from ``lookup``. Keys are stable across evaluations."""
    if rows_per_key:
        return top_hot_keys(lookup, rows_per_key, MIN_HOT_ROWS, *keys)
    hot_keys = sample_hot_keys(rows, keys)
    matched = lookup.join(F.broadcast(hot_keys), keys, "left_semi")
    return hot_keys.join(F.broadcast(matched), keys, "left")


def _split_skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot: DataFrame,
    keys: list[str],
    added: list[str],
) -> DataFrame:
    """Resolve ``hot`` and null keys with a broadcast join, and shuffle only the remaining rows."""
    joined = rows.join(
        F.broadcast(hot.select(*keys, F.struct(*added).alias("_hot"))), keys, "left"
    )
    is_cold = F.isnull("_hot") & all_not_null(*keys)
    resolved = joined.filter(~is_cold).select(*rows.columns, "_hot.*")
    return resolved.unionByName(
        joined.filter(is_cold).drop("_hot").join(lookup, keys, "left")
    )


def _salted_skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot: DataFrame,
    keys: list[str],
    added: list[str],
) -> DataFrame:
    """Broadcast join ``hot`` keys and shuffle join the rest, salting already resolved rows to spread them evenly."""
    payload = F.struct(*added)
    joined = rows.join(
        F.broadcast(hot.select(*keys, payload.alias("_hot"))), keys, "left"
    )

    # Rows with a hot or null key are shuffled on a salt instead, and any match on the salt is ignored.
    # The salt is deterministic across task retries, and differs for duplicate rows in different input partitions.
    is_cold = F.isnull("_hot") & all_not_null(*keys)
    salt = F.xxhash64(F.spark_partition_id(), *rows.columns).cast(
        rows.schema[keys[0]].dataType
    )
    salted = joined.withColumn(
        "_route", F.when(is_cold, F.col(keys[0])).otherwise(salt)
    )

    cold = lookup.select(
        *(F.col(key).alias(f"_cold_{key}") for key in keys), payload.alias("_cold")
    )
    condition = all_of(
        F.col(left_key) == F.col(f"_cold_{key}")
        for left_key, key in zip(["_route", *keys[1:]], keys)
    )
    values = F.when(is_cold, F.col("_cold")).otherwise(F.col("_hot"))
    return salted.join(cold, condition, "left").select(
        *rows.columns, *(values[name].alias(name) for name in added)
    )
