"""Tests for merging Burrows-Wheeler transforms and using them to remove repeated byte sequences."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import bwt, queries
from playtally.llm.arrays import to_ragged_bytes
from playtally.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_texts,
    with_conflicting_columns,
    build_edge_case_rows,
)

byte_strings = st.lists(st.sampled_from([0, 1, 255]), max_size=25).map(bytes)


@settings(deadline=None)
@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 30),
)
def test_merged_transforms_match_transform_of_all_strings(shards, depth):
    transforms = [
        bwt.transform(
            bwt.add_terminators(*to_ragged_bytes(pa.array(shard, pa.binary())))
        )[0]
        for shard in shards
    ]
    all_strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (string[start:], string_index, string[start - 1] + 1 if start else 0)
        for string_index, string in enumerate(all_strings)
        for start in range(len(string) + 1)
    )
    expected_lcp = [0] + [
        len(os.path.commonprefix([previous[0], current[0]]))
        for previous, current in zip(suffixes, suffixes[1:])
    ]

    merged = bwt.merge(transforms, 26)
    assert np.concatenate(transforms)[merged.interleave].tolist() == [
        preceding_symbol for _, _, preceding_symbol in suffixes
    ]
    assert merged.common.tolist() == expected_lcp
    assert bwt.merge(transforms, depth).common.tolist() == [
        min(length, depth) for length in expected_lcp
    ]


def deduplicate_brute_force(texts, length):
    texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    substring_counts = Counter(
        text[start : start + length]
        for text in texts.values()
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts.items():
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        num_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        yield doc_id, len(text), int(removed_mask.sum()), num_spans, np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def summarize_deduplication(docs, **options):
    return remove_repeated_bytes(docs, **options).selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )


def test_matches_brute_force_at_min_length_boundary_and_on_edge_case_rows(spark):
    texts = list(EDGE_CASE_TEXTS)
    long_text = generate_text("long", 25_000)
    for length in (199, 200, 201):
        passage = generate_text(length, 50)[:length]
        texts += [f"<{passage}>", f"{generate_text(-length, 70)}[{passage}]"]
    text_to_split = generate_text("halves", 50)[:300]
    texts += [
        text_to_split,
        text_to_split[:150],
        text_to_split[150:],
        "a" * 200,
        "b" * 201,
        "c" * 70_000,
        "xyz" * 67,
        "uvw" * 68,
    ]
    texts += ["é" + "日本" * 40 + "à", "ĩ" + "日本" * 40 + "á"]
    texts += [
        long_text,
        "new" + long_text[500:-500],
        *[generate_text("flood", 60)] * 30,
    ]
    texts = dict(enumerate(texts, -3))
    docs = with_conflicting_columns(
        create_dataframe(spark, build_edge_case_rows(texts))
    )
    assert_same_rows(summarize_deduplication(docs), deduplicate_brute_force(texts, 200))


def test_skewed_anchors_are_reprocessed_without_missing_repeats(spark, as_if_large):
    shared_line = generate_text("line", 50)[:190]
    passage = generate_text("passage", 50)
    texts = [
        f"{generate_text(('a', n), 30)}{generate_text(n // 2, 9)[: n // 2]}{shared_line}{n % 2}{generate_text(('b', n), 30)}"
        for n in range(40)
    ]
    texts += [
        f"{generate_text(('c', n), 30)} {passage} {generate_text(('d', n), 30)}"
        for n in range(30)
    ]
    texts = dict(enumerate(texts + texts[:3]))
    assert_same_rows(
        summarize_deduplication(
            create_dataframe(spark, texts.items()), crowd_bytes=1_000
        ),
        deduplicate_brute_force(texts, 200),
    )


@pytest.mark.parametrize(
    "length, alphabet", [(3, "abcdefghijklmnopqrstuvwxyzé"), (40, "aaaaaaaaaab")]
)
def test_removes_random_repeats_with_small_alphabet(spark, length, alphabet):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices(alphabet, k=doc_id * 5)) for doc_id in range(50)
    }
    assert_same_rows(
        summarize_deduplication(
            create_dataframe(spark, texts.items()), min_length=length
        ),
        deduplicate_brute_force(texts, length),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_dataframe(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    reference_rows = deduplicate_brute_force(read_texts(data_dir), 200)
    expected = [
        (*stats, hashlib.sha256(retained_bytes).hexdigest())
        for *stats, retained_bytes in reference_rows
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)
