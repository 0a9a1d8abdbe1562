"""Tests for exact deduplication."""

import hashlib
import re

import pytest

from playtally.llm import queries, queries_sql
from playtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.compare import assert_matches_corpus_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)

LONG_TEXT = generate_text("long", 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a\t\n b",
    " a b",
    "A b",
    "a b",
    LONG_TEXT,
    LONG_TEXT.replace(" ", "\n"),
    LONG_TEXT + "!",
    None,
]
TEXTS += [generate_text(i % 40, 5) for i in range(60)] + ["flood"] * 300


def deduplicate_brute_force(rows):
    normalised = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, text in normalised:
        group_ids = [
            other_id for other_id, other_text in normalised if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        is_kept = doc_id is not None and doc_id == keep_id
        yield doc_id, keep_id, len(group_ids), is_kept, hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize("hash_bits", [128, 4])
def test_groups_by_byte_equality_despite_hash_collisions(spark, as_if_large, hash_bits):
    rows = [
        *enumerate(TEXTS, -5),
        (7, "a b"),
        (7, "another"),
        (None, "a b"),
        (None, "alone"),
    ]
    result_df = find_exact_duplicates(
        with_conflicting_columns(create_dataframe(spark, rows)), hash_bits=hash_bits
    )
    assert_same_rows(result_df, deduplicate_brute_force(rows))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a  b", "en"),
        (1, "a\nb", None),
        (1, "a\nb", None),
        (2, None),
        (4, ""),
        (None, "c"),
        (5, "d"),
    ]
    docs = with_conflicting_columns(create_dataframe(spark, rows)).select(
        "text", "row", "lang", "doc_id", "kept"
    )
    expected = [
        (text, "extra", None, doc_id, "extra")
        for doc_id, text in [(1, "a\nb"), (2, None), (5, "d")]
    ]
    assert_same_rows(drop_exact_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_dataframe(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.exact_duplicates(spark, data_dir),
        queries_sql.EXACT_DUPLICATES,
        data_dir,
    )
