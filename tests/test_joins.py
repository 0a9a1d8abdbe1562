"""Tests that the many-to-one joins match a standard join and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtally.operators.joins import anti_join, attach_aggregates, left_join
from playtally.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import create_dataframe

SKEWED_KEYS = (
    ["hot"] * 12_000
    + ["hot and unlisted"] * 8_000
    + [None] * 8_000
    + [f"k{n % 900}" for n in range(4_000)]
)
LOOKUP_ENTRIES = {"hot": -1, "k1": None, None: -2, "unused": -3} | {
    f"k{n}": n for n in range(0, 900, 2)
}


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def rows(spark):
    return create_dataframe(
        spark, [(key, "x") for key in SKEWED_KEYS], "key string, kind string"
    ).repartition(64)


@pytest.fixture
def lookup(spark):
    return create_dataframe(
        spark,
        [(key, "x", value) for key, value in LOOKUP_ENTRIES.items()],
        "key string, kind string, value int",
    )


def get_max_task_share(df):
    partition_sizes = Counter(
        row[0] for row in collect_tuples(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("rescan", [False, True])
def test_left_join(rows, lookup, rescan):
    expected = [
        (key, "x", None if key is None else LOOKUP_ENTRIES.get(key))
        for key in SKEWED_KEYS
    ]
    assert_same_rows(left_join(rows, lookup, ["key", "kind"], rescan=rescan), expected)


@pytest.mark.usefixtures("either_size")
def test_anti_join(rows, lookup):
    expected = [
        (key, "x") for key in SKEWED_KEYS if key is None or key not in LOOKUP_ENTRIES
    ]
    assert_same_rows(anti_join(rows, lookup.union(lookup), ["key"]), expected)


@pytest.mark.usefixtures("either_size")
def test_attach_aggregates(rows):
    key_counts = Counter(SKEWED_KEYS)
    expected = [
        (key, "x", None if key is None else key_counts[key]) for key in SKEWED_KEYS
    ]
    assert_same_rows(attach_aggregates(rows, ["key"], {"size": F.count("*")}), expected)


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_keys_do_not_skew_partitions(rows, lookup):
    assert get_max_task_share(rows.join(lookup, ["key", "kind"], "left")) > 1 / 3
    assert get_max_task_share(left_join(rows, lookup, ["key", "kind"])) < 1 / 4
    assert (
        get_max_task_share(attach_aggregates(rows, ["key"], {"size": F.count("*")}))
        < 1 / 4
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_null_key_collision_is_ignored(spark):
    null_key_df = create_dataframe(spark, [(None,)], "key string").coalesce(1)
    lookup_df = null_key_df.select(
        F.xxhash64(F.lit(0)).cast("string").alias("key"), F.lit(1).alias("value")
    )
    assert collect_tuples(left_join(null_key_df, lookup_df, ["key"])) == [(None, None)]


@pytest.mark.usefixtures("as_if_large")
def test_rescan_join_does_not_shuffle_hot_or_null_keys(rows, lookup):
    materialized_df = materialize(rows.coalesce(4), "rows").withColumn(
        "origin", F.spark_partition_id()
    )
    joined_df = left_join(materialized_df, lookup, ["key", "kind"], rescan=True)
    shuffled_keys = [
        key
        for key, was_shuffled in collect_tuples(
            joined_df.selectExpr("key", "origin != spark_partition_id()")
        )
        if was_shuffled
    ]
    assert sorted(shuffled_keys) == sorted(
        key for key in SKEWED_KEYS if key and key.startswith("k")
    )
