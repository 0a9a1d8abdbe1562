"""Tests for the FTRL learner, temperature scaling and language identification."""

import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playtally.llm import language_id, queries
from playtally.llm.corpus import documents
from playtally.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from playtally.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, larger_data_dir):
    return train_language_model(
        documents(spark, larger_data_dir).filter("doc_id % 2 = 0"), sample_documents=300
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=900)
    features = np.column_stack([labels, rng.integers(3, 400, size=900)]).ravel()
    rows = SparseRows(features, np.ones(len(features), np.float32), np.arange(901) * 2)
    sparse_weights, dense_weights = (
        Ftrl(l1=l1).fit(rows, labels, 3, 400) for l1 in (1.0, 0.0)
    )
    assert (rows.times(sparse_weights).argmax(axis=1) == labels).all()
    assert (
        sparse_weights[:, 3:].any(axis=0).mean() < 0.05
        and dense_weights[:, 3:].any(axis=0).mean() > 0.5
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.standard_normal((4_000, 3)) * 2
    labels = (softmax(logits).cumsum(axis=1) < rng.random((4_000, 1))).sum(axis=1)
    assert fit_temperature(logits * 3, labels) == pytest.approx(3, rel=0.1)


def test_ngram_counts_match_brute_force():
    texts = ["", "a", "Abab abc", "日本日本😀"]
    _, counts, offsets = language_id._count_ngrams(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = f" {text.lower()} "
        expected_counts = Counter(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )
        assert sorted(counts[start:end]) == sorted(expected_counts.values())


@pytest.mark.parametrize("piece", [1, 2, 3, 7])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, piece):
    texts = [pa.array(["Abab 日本日本😀 abc ABC"[:length]]) for length in range(19)]
    unchunked_counts = [language_id._count_ngrams(text) for text in texts]
    monkeypatch.setattr(language_id, "_PIECE_CHARACTERS", piece)
    for text, expected in zip(texts, unchunked_counts):
        assert all(map(np.array_equal, language_id._count_ngrams(text), expected))


def test_ngram_counting_has_bounded_peak_memory_for_long_text():
    texts = pa.array(["some words of a long text " * 400_000])
    tracemalloc.start()
    try:
        language_id._count_ngrams(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * texts.nbytes


def test_query_is_accurate_on_held_out_documents(spark, larger_data_dir):
    labels_df = documents(spark, larger_data_dir).select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, larger_data_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            f"text {'x' * n}",
            "secret" if zlib.crc32(str(n).encode()) % 3 == 1 else "en",
        )
        for n in range(30)
    ]
    create_dataframe(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.predicted_languages(spark, str(tmp_path))
        .select("lang_pred")
        .distinct(),
        [("en",)],
    )


def test_scores_of_short_unseen_texts_are_calibrated(spark, larger_data_dir, model):
    held_out_df = documents(spark, larger_data_dir).filter("doc_id % 2 = 1")
    rows = identify_languages(
        held_out_df.withColumn("text", F.substring_index("text", " ", -4)), model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert accuracy > 0.85 and np.mean([row.score for row in rows]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(
    spark, larger_data_dir, model
):
    longest_by_lang = dict(
        documents(spark, larger_data_dir)
        .groupBy("lang")
        .agg(F.max_by("text", "n_chars"))
        .collect()
    )
    mostly_german = longest_by_lang["en"] + longest_by_lang["de"] * 60
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "12 + 3 = 15 😀"),
        (None, mostly_german),
        *[(21, longest_by_lang["fr"])] * 2,
    ]
    docs = with_conflicting_columns(create_dataframe(spark, rows))
    predictions = (
        identify_languages(docs, model).select("doc_id", "lang_pred", "score").collect()
    )
    assert len(predictions) == len(rows)
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(n, 0) for n in (0, 1, 2, 3, 20)}

    filtered_df = filter_by_language(
        docs.filter("doc_id IS NULL OR doc_id >= 20"), model, ["de", "fr"]
    )
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(None, "extra"), (21, "extra"), (21, "extra")],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label"), (2, None, "en"), (3, "123", "en")]]
)
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs = create_dataframe(spark, rows)
    model = train_language_model(docs)
    assert_same_rows(
        identify_languages(docs, model).select("lang_pred", "score"),
        [("und", 0.0)] * len(rows),
    )
    assert filter_by_language(docs, model).count() == 0
