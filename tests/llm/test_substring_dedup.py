"""Tests for word-level deduplication of repeated passages."""

import random
import re

import pytest

from playtally.llm import queries, queries_sql, substring_dedup
from playtally.llm.substring_dedup import remove_repeated_passages
from tests.llm.compare import assert_matches_corpus_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
    build_edge_case_rows,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_brute_force(texts, window):
    seen = set()
    for doc_id in sorted(texts):
        words, removed_positions = split(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, (
            len(words),
            len(removed_positions),
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
        )


def assert_matches_brute_force(docs, texts, window):
    rows = remove_repeated_passages(docs, window).collect()
    assert len(rows) == len(texts)
    actual = {row.doc_id: (row.n_words, row.n_removed, split(row.text)) for row in rows}
    assert actual == dict(deduplicate_brute_force(texts, window))
    words_by_doc = {doc_id: split(text) for doc_id, text in texts.items()}
    for row in rows:
        for start, end, source_id, source_start in row.repeats:
            assert (source_id, source_start) < (
                row.doc_id,
                start,
            ) and end - start >= window
            assert (
                words_by_doc[row.doc_id][start:end]
                == words_by_doc[source_id][source_start : source_start + end - start]
            )


def test_matches_brute_force_for_all_alignments_and_edge_case_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_BUCKET_TEXT_BYTES", 200_000)
    texts, long_text = list(EDGE_CASE_TEXTS), generate_text("long", 60_000)
    for offset in range(11):
        for length in (19, 20, 21):
            passage = generate_text((offset, length), length)
            texts += [
                f"{generate_text((offset, length, 1), offset)} {passage} end",
                f"{generate_text((offset, length, 2), 3)}\n{passage}",
            ]
    # One line appears in a third of the texts, but only some share enough surrounding words to fill a window.
    shared_line = generate_text("line", 14)
    texts += [
        f"{generate_text(('own', n), n % 13)} {generate_text(('near', n // 2), n // 2 % 9)} {shared_line} {n}"
        for n in range(70)
    ]
    texts += [generate_text("flood", 45)] * 40 + [
        "la " * 5_000,
        "é ü " * 11,
        long_text,
        "new " + long_text[1_000:-1_000],
    ]
    random.Random(1).shuffle(texts)
    texts = {(i - 50) * 2**40: text for i, text in enumerate(texts)}
    assert_matches_brute_force(
        with_conflicting_columns(
            create_dataframe(spark, build_edge_case_rows(texts), files=5)
        ),
        texts,
        20,
    )


@pytest.mark.parametrize("window, vocabulary", [(1, 500), (7, 5)])
def test_removes_random_repeats_with_small_vocabulary(spark, window, vocabulary):
    texts = {
        doc_id: generate_text(doc_id, doc_id * 3, vocabulary) for doc_id in range(60)
    }
    assert_matches_brute_force(create_dataframe(spark, texts.items()), texts, window)


def test_extends_match_to_full_repeat_and_preserves_whitespace(spark):
    passage = generate_text("passage", 600)
    docs = create_dataframe(
        spark,
        [(1, f"one two three {passage} four"), (2, f"Title\n\n{passage}\nThe  end\n")],
    )
    deduplicated_row = remove_repeated_passages(docs).filter("doc_id = 2").first()
    assert (
        deduplicated_row.text,
        [tuple(repeat) for repeat in deduplicated_row.repeats],
    ) == ("Title\n\nThe  end\n", [(1, 601, 1, 3)])


def test_heavily_duplicated_and_periodic_texts_reference_previous_occurrence(spark):
    docs = create_dataframe(
        spark,
        [*enumerate([generate_text("flood", 30)] * 50), (50, "tick tock " * 100_000)],
        files=1,
    )
    repeats = {
        row.doc_id: [*map(tuple, row.repeats)]
        for row in remove_repeated_passages(docs).collect()
    }
    assert repeats == {0: [], 50: [(2, 200_000, 50, 0)]} | {
        n: [(0, 30, n - 1, 0)] for n in range(1, 50)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_dataframe(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.repeated_passages(spark, data_dir),
        queries_sql.REPEATED_PASSAGES,
        data_dir,
    )
