"""Tests for ranks, running totals, lag/lead and top-k, using Python's sort as the reference."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.operators.ordering import SortKey, ascending, descending_by
from playtally.operators.ranking import global_rank, running_total, with_neighbours
from playtally.operators.top import top_k, top_k_per_group, top_k_with_overall_rank
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import create_dataframe

SCHEMA = "score int, label string"
SORT_ORDER = descending_by("score", "label")
# The last two are in code-point order, which UTF-16 would reverse.
LABELS = [None, "", "B", "a", "\uff5e", "\U0001f3b2"]


def sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: (row[0] is None, -(row[0] or 0), row[1] is None, row[1] or ""),
    )


def generate_tied_rows(count):
    rng = random.Random(count)
    return [
        (rng.choice([None, *range(-2, 12)]), rng.choice(LABELS)) for _ in range(count)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.none() | st.integers(-3, 3), st.sampled_from(LABELS)), max_size=40
    ),
    partitions=st.integers(1, 9),
)
def test_global_rank_is_consecutive_under_any_partitioning(spark, rows, partitions):
    ranked_df = global_rank(
        create_dataframe(spark, rows, SCHEMA).repartition(partitions),
        SORT_ORDER,
        "rank",
    )
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sort_rows(rows), 1)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_global_rank_distributes_tied_rows_across_tasks(spark):
    rows = generate_tied_rows(1_000) + [(5, "a")] * 3_000
    ranked_df = global_rank(
        create_dataframe(spark, rows, SCHEMA).repartition(24), SORT_ORDER, "rank"
    )
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sort_rows(rows), 1)]
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in ranked_df.inputFiles())
        < len(rows) / 4
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 1, 300])
def test_running_total_accumulates_across_partitions(spark, count):
    rows = sort_rows(generate_tied_rows(count))
    cumulative_sums = list(accumulate(score or 0 for score, _ in rows))
    result_df = running_total(
        create_dataframe(spark, generate_tied_rows(count), SCHEMA),
        SORT_ORDER,
        "score",
        "position",
        "so_far",
        "in_all",
    )
    assert_same_rows(
        result_df,
        [
            (*row, index + 1, cumulative_sums[index], cumulative_sums[-1])
            for index, row in enumerate(rows)
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("large_group_rows", [1, 50, 10_000])
def test_with_neighbours_is_unaffected_by_group_splitting(spark, large_group_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaaaabbbbcdefg"), time, rng.choice([None, 1, 2]))
        for time in range(400)
    ]
    expected = []
    for _, members in groupby(sorted(rows), key=lambda row: row[0]):
        group = list(members)
        padded_values = [None, *({"value": row[2]} for row in group), None]
        expected += [
            (*row, index + 1, padded_values[index], padded_values[index + 2])
            for index, row in enumerate(group)
        ]
    df = create_dataframe(spark, rows, "key string, time int, value int")
    result_df = with_neighbours(
        df, ["key"], ascending("time"), ["value"], large_group_rows=large_group_rows
    )
    assert_same_rows(result_df, expected)


def test_top_k_respects_null_ordering(spark):
    df = create_dataframe(spark, [(2, "a"), (None, "b"), (1, "c")], SCHEMA)
    assert collect_tuples(top_k(df, [SortKey("score", nulls_first=True)], 2)) == [
        (None, "b"),
        (1, "c"),
    ]
    assert collect_tuples(top_k(df, SORT_ORDER, None)) == [
        (2, "a"),
        (1, "c"),
        (None, "b"),
    ]


@pytest.mark.parametrize("limit_threshold", [1_000, 2])
def test_top_k_per_group(spark, configure, limit_threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", limit_threshold)
    rows = generate_tied_rows(200)
    group_counts = Counter()
    expected = []
    for score, label in sort_rows(rows):
        group_counts[label] += 1
        if group_counts[label] <= 3:
            expected.append((score, label, group_counts[label]))
    assert_same_rows(
        top_k_per_group(
            create_dataframe(spark, rows, SCHEMA),
            ["label"],
            descending_by("score"),
            3,
            "place",
        ),
        expected,
    )


@pytest.mark.parametrize(("label", "k"), [("a", 7), ("B", 500), ("nobody", 3)])
@pytest.mark.parametrize("few_rows", [10_000, 5])
def test_filtered_top_k_preserves_overall_rank(spark, label, k, few_rows):
    rows = generate_tied_rows(300)
    expected = [
        (*row, rank) for rank, row in enumerate(sort_rows(rows), 1) if row[1] == label
    ][:k]
    top_df = top_k_with_overall_rank(
        create_dataframe(spark, rows, SCHEMA),
        SORT_ORDER,
        F.col("label") == label,
        k,
        "rank",
        few_rows,
    )
    assert_same_rows(top_df, expected)
