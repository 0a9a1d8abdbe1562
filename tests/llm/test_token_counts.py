"""Tests for token counting and the token totals ledger."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from playtally.llm.queries import WORD_TOKENIZER
from playtally.llm.token_counts import TokenLedger, count_tokens
from playtally.llm.tokenizing import tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)

TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "tokenizer": pa.string(),
        "n_tokens": pa.int64(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)


def test_count_tokens_counts_every_row_with_and_without_tokenizer(spark):
    path = tokenizer_file(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text("long", 20_000)]),
        (None, "no id"),
        (4, "x"),
    ]
    docs = with_conflicting_columns(create_dataframe(spark, rows))
    word_counts = [
        (doc_id, None, None, len((text or "").encode().split()), "words")
        for doc_id, text in rows
    ]
    token_counts = [
        (doc_id, None, None, len(tokenizer.encode(text or "").ids), "word_bpe_49k")
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(docs), word_counts)
    assert_same_rows(count_tokens(docs, path), token_counts)


def test_totals_reflect_random_upserts_and_deletes_across_snapshots(spark, tmp_path):
    ledger, rng, state, expected_totals = (
        TokenLedger(spark, str(tmp_path), snapshot_every=2),
        random.Random(1),
        {},
        {},
    )
    keys = [(doc_id, tokenizer) for doc_id in range(30) for tokenizer in ("v1", "v2")]
    for batch_id in (0, 1, 5, 6, 7):
        labels = [(source, lang) for source in ("web", None) for lang in ("en", "de")]
        upserts = {
            key: (rng.randrange(50), *rng.choice(labels))
            for key in rng.sample(keys, 25)
        }
        deleted_keys = rng.sample(keys, 12)
        counts = create_dataframe(
            spark,
            [(*key, *values) for key, values in upserts.items()],
            TOKEN_COUNT_SCHEMA,
        )
        assert ledger.commit(
            batch_id, counts, create_dataframe(spark, deleted_keys, TOKEN_COUNT_SCHEMA)
        )
        state = {
            key: values
            for key, values in (state | upserts).items()
            if key not in deleted_keys
        }
        groups = defaultdict(list)
        for (_, tokenizer), (n_tokens, source, lang) in state.items():
            groups[source, lang, tokenizer].append(n_tokens)
        expected_totals[batch_id] = [
            (*group, len(lengths), sum(lengths)) for group, lengths in groups.items()
        ]
        assert_same_rows(ledger.totals(), expected_totals[batch_id])
    assert_same_rows(
        TokenLedger(spark, str(tmp_path)).totals(as_of=4), expected_totals[1]
    )


def test_batch_commits_exactly_once_after_interrupted_attempt(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    initial, revised = (
        create_dataframe(spark, [(1, "v1", n_tokens, "web", "en")], TOKEN_COUNT_SCHEMA)
        for n_tokens in (10, 7)
    )
    ledger.commit(1, initial)

    def fail_on_totals_write(writer, path):
        if path.endswith("/totals"):
            raise InterruptedError
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_totals_write)
        ledger.commit(3, revised)
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 1, 10)])

    assert [
        ledger.commit(3, revised),
        ledger.commit(3, revised),
        ledger.commit(1, initial),
    ] == [True, False, False]
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 1, 7)])
    with pytest.raises(ValueError, match="batch 2"):
        ledger.commit(2, initial)


def test_ledger_handles_empty_batches_duplicates_and_nulls(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().count() == 0
    assert ledger.commit(0, count_tokens(create_dataframe(spark, [])))
    rows = [
        (1, "v1", 5),
        (1, "v1", 5),
        (2, "v1", 3),
        (2, "v1", 4),
        (3, "v1", None),
        (None, "v1", 99),
        (4, None, 99),
    ]
    ledger.commit(
        1,
        create_dataframe(spark, rows, TOKEN_COUNT_SCHEMA).selectExpr(
            "*", "true AS deleted", "'x' AS batch", "9 AS n_documents"
        ),
    )
    assert_same_rows(ledger.totals(), [(None, None, "v1", 3, 9)])
