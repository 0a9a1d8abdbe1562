"""Tests for the array helpers, word tokenization and record packing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import cells
from playtally.llm.arrays import (
    mix64,
    split_ranges_by_size,
    merge_spans_by_row,
    window_hashes,
)
from playtally.llm.linking import find_component_roots
from playtally.llm.words import Words

hypothesis_settings = settings(deadline=None, max_examples=60)


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "é", "\x00", "abcdefgh", " ", "\n", "\x0e", " "])
        ).map("".join)
    )
)
def test_words_are_split_on_ascii_whitespace_and_hashed_in_full(texts):
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", text.encode()) for text in texts]
    flat_words = [word for text_words in expected for word in text_words]
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert words.take(np.arange(len(flat_words))).to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 1), max_size=200), st.integers(1, 21))
def test_window_hashes_match_iff_windows_are_equal(items, width):
    windows = [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
    hashes = window_hashes(mix64(np.array(items, np.int64)), width)
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_spans_per_row(spans):
    rows, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    covered = {
        (row, offset)
        for row, start, length in spans
        for offset in range(start, start + length)
    }
    merged = list(zip(*merge_spans_by_row(rows, starts, starts + lengths)))
    assert {
        (row, offset) for row, start, end in merged for offset in range(start, end)
    } == covered
    assert len(merged) == sum(
        (row, offset - 1) not in covered for row, offset in covered
    )


def test_oversized_row_gets_its_own_range():
    assert list(split_ranges_by_size(np.array([4, 6, 50, 0, 3, 8]), 10)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 5))))
def test_pack_unpack_round_trip(rows):
    dtype = np.dtype([("value", "<i8"), ("bucket", "<u2")])
    records = np.array(rows, dtype)
    settled_batch = cells.pack(records[:1], records["bucket"][:1], settled=True)
    table = pa.Table.from_batches(
        [cells.pack(records, records["bucket"]), settled_batch]
    )
    assert sorted(cells.unpack(table, dtype).tolist()) == sorted(rows)
    assert cells.unpack(table, dtype, settled=True).tolist() == rows[:1]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_connected_component_root_is_min_node_id(edges):
    expected = list(range(20))
    for edge in edges:
        merged_roots = {expected[node] for node in edge}
        expected = [
            min(merged_roots) if root in merged_roots else root for root in expected
        ]
    assert (
        find_component_roots(20, *np.array(edges, np.int64).reshape(-1, 2).T).tolist()
        == expected
    )
