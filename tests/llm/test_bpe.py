"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally.llm import bpe, queries, tokenizing
from playtally.llm.arrays import list_array
from playtally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from playtally.llm.tokenizing import LibraryEncoder, tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aAéΣİ1'.< \n\t ́ \u0085\x1c日😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "a" * 40,
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.Codec(Path(path).read_text())


@pytest.fixture(scope="module")
def wordwise_library(path):
    return LibraryEncoder(Path(path).read_text())


def encode_reference_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(texts)
def test_encode_and_decode_match_library_for_arbitrary_text(
    library, codec, wordwise_library, input_texts
):
    expected = [encode_reference_ids(library, text) for text in input_texts]
    column = pa.array(input_texts, pa.string())
    assert list_array(*codec.encode(column)).to_pylist() == expected
    assert list_array(*wordwise_library.encode(column)).to_pylist() == expected
    assert codec.decode(*codec.encode(column)).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)))
def test_decode_matches_library_for_arbitrary_ids(library, codec, ids):
    decoded = codec.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_cache_eviction_does_not_change_token_ids(library, codec, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2_000)
    for seed in range(5):
        text = generate_text(seed, 300, 200)
        assert codec.encode(pa.array([text]))[0].tolist() == encode_reference_ids(
            library, text
        )


def test_encodes_whole_text_when_normalizer_spans_word_boundaries(path):
    config = json.loads(Path(path).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "joined",
    }
    tokenizer_json = json.dumps(config)
    text = "a b c a b"
    for encoder in (bpe.Codec(tokenizer_json), LibraryEncoder(tokenizer_json)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_reference_ids(
            Tokenizer.from_str(tokenizer_json), text
        )


def test_rejects_unsupported_tokenizer_features(path):
    config = json.loads(Path(path).read_text())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(config))


def test_encodes_and_decodes_edge_case_rows_independently(spark, path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text("long", 40_000), "the" * 30_000]),
        (None, "no id"),
        (4, "x"),
        (4, "y"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_dataframe(spark, rows)), path
    )
    expected_encoded = [
        (doc_id, encode_reference_ids(library, text)) for doc_id, text in rows
    ]
    assert_same_rows(encoded_df, expected_encoded)
    expected_decoded = [
        (doc_id, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_encoded
    ]
    assert_same_rows(bpe.decode(encoded_df, path), expected_decoded)


def test_handles_null_ids_invalid_utf8_and_empty_input(spark):
    path = tokenizer_file(BYTE_TOKENIZER)
    encoded_df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -5, 99999, 65))"
    ).toDF("doc_id", "ids")
    assert_same_rows(bpe.decode(encoded_df, path), [(1, ""), (2, "ab")])
    # The middle byte is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert_same_rows(
        bpe.encode_and_decode(invalid_utf8_df, path).select("decoded"), [("a�b",)]
    )
    assert bpe.encode_and_decode(create_dataframe(spark, []), path).count() == 0


def test_query_digests_match_library_output(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        ids = encode_reference_ids(tokenizer, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_digests(spark, data_dir), expected)
