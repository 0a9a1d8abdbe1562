"""Tests for the pipeline stages, using synthetic documents injected into the corpus."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playtally.llm.corpus import documents
from playtally.llm.queries import WORD_TOKENIZER
from playtally.llm.tokenizing import tokenizer_file
from playtally.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import create_dataframe, generate_text, with_conflicting_columns

ORIGINAL, RESPACED, EDITED, DIGITS, MISSING = range(1_000_000, 1_000_005)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    """Return the pipeline input and each stage's output, keyed by name."""
    corpus_df = documents(spark, data_dir)
    # Build a synthetic document by reversing the word order of an existing one.
    words = (
        corpus_df.filter("lang = 'en'")
        .agg(F.max_by("text", "n_chars"))
        .first()[0]
        .split()[::-1]
    )
    injected_rows = [
        (ORIGINAL, " ".join(words)),
        (RESPACED, "\n".join(words)),
        (EDITED, " ".join(["the", *words[2:]])),
    ]
    injected_rows += [
        injected_rows[0],
        (None, " ".join(words)),
        (DIGITS, "12 34"),
        (MISSING, None),
    ]
    stage_dfs = {
        "input": with_conflicting_columns(
            corpus_df.unionByName(
                create_dataframe(spark, injected_rows), allowMissingColumns=True
            )
        )
    }
    docs = stage_dfs["input"]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return stage_dfs


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_tuples(df.select("doc_id"))}


def test_each_filter_drops_expected_injected_documents_and_keeps_clean_ones(tables):
    injected_ids = set(range(ORIGINAL, MISSING + 1))
    assert collect_doc_ids(tables["language_id"]) & injected_ids == {
        ORIGINAL,
        RESPACED,
        EDITED,
    }
    assert collect_doc_ids(tables["exact_dedup"]) & injected_ids == {ORIGINAL, EDITED}
    assert collect_doc_ids(tables["near_dedup"]) & injected_ids == {ORIGINAL}
    assert collect_doc_ids(tables["language_id"]) >= collect_doc_ids(
        tables["input"].filter("n_chars > 200")
    )
    assert tables["near_dedup"].count() > 0.9 * tables["exact_dedup"].count()


def test_schema_is_preserved_until_final_stage(tables):
    *document_dfs, _ = tables.values()
    assert all(df.dtypes == tables["input"].dtypes for df in document_dfs)


def test_source_mix_upsamples_word_count_by_50_percent(tables):
    input_rows, mixed_rows = (
        collect_tuples(tables[name].select("text", "n_chars"))
        for name in ("near_dedup", "source_mix")
    )
    input_word_count, mixed_word_count = (
        sum(len(text.encode().split()) for text, _ in rows)
        for rows in (input_rows, mixed_rows)
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, abs=11)
    assert all(n_chars == len(text) for text, n_chars in mixed_rows)
    assert collect_doc_ids(tables["source_mix"]) <= collect_doc_ids(
        tables["near_dedup"]
    )


def test_every_mixed_row_is_encoded(tables):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    mixed_rows = collect_tuples(tables["source_mix"].select("doc_id", "text"))
    expected = [
        (doc_id, np.array(tokenizer.encode(text).ids, "<u4").tobytes())
        for doc_id, text in mixed_rows
    ]
    assert_same_rows(tables["bpe"].select("doc_id", "ids"), expected)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [1, 1, 4, 5, None]),
        ("exact_dedup", [1, 2, 4]),
        ("near_dedup", [1, 2, 4]),
        ("source_mix", [1, 1, 4, 4, 5]),
        ("bpe", [1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_without_upstream_cleaning(
    spark, data_dir, name, expected
):
    long_row = (1, generate_text("long", 30_000), "en", "a")
    rows = [
        long_row,
        long_row,
        (2, None),
        (3, "", "en", "a"),
        (4, "the same words"),
        (5, "the same words", "en", "a"),
    ]
    docs = create_dataframe(spark, [*rows, (None, "no id", "en", "a")]).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs), data_dir
    )
    assert_same_rows(
        materialize(result_df, name).select("doc_id"),
        [(doc_id,) for doc_id in expected],
    )


def test_empty_input_returns_no_rows(spark, data_dir, tmp_path):
    documents(spark, data_dir).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
