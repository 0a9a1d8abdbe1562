"""Tests for the minimal perfect hash function and the binary token store."""

import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from playtally.llm import queries, token_store
from playtally.llm.arrays import mix64
from playtally.llm.perfect_hash import bucket_of, find_pilots, slot_of
from playtally.llm.token_store import TokenStore, write_token_store
from playtally.llm.tokenizing import tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_texts,
    with_conflicting_columns,
    build_edge_case_rows,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.BYTE_TOKENIZER)


def build_expected_layout(texts, tokenizer_path, suffix_ids):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id in sorted(texts):
        ids = (
            tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
            + suffix_ids
        )
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize("keys", [*range(1, 12), 100, 50_000])
def test_perfect_hash_maps_n_keys_to_n_distinct_slots(keys):
    hashes = mix64(np.arange(keys) * 7 - keys)
    slots = slot_of(hashes, find_pilots(hashes)[bucket_of(hashes, keys)], keys)
    assert sorted(slots.tolist()) == list(range(keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(mix64(np.array([1, 2, 1])))


@pytest.mark.parametrize("end_id, id_type", [(None, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_by_key_and_in_doc_id_order(
    spark, tmp_path, path, end_id, id_type
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("long", 30_000),
                *(generate_text(n, n) for n in range(60)),
            ],
            -9,
        )
    )
    texts |= {-(2**63): "lowest", 2**63 - 1: "highest"}
    docs = with_conflicting_columns(
        create_dataframe(spark, build_edge_case_rows(texts))
    )
    store_dir = tmp_path / "my store"
    write_token_store(
        docs, str(store_dir), path, end_id, shard_text_bytes=60_000, keys_per_part=10
    )

    store = TokenStore.open(str(store_dir))
    expected = list(build_expected_layout(texts, path, [end_id] if end_id else []))
    assert (
        store.id_type == id_type
        and len(store.shard_tokens) > 2
        and len(store.part_keys) > 2
    )
    assert_same_rows(
        store.read(docs.select("doc_id").union(spark.range(1_000, 1_100))), expected
    )
    assert [store.get(doc_id).astype("<u4").tobytes() for doc_id in sorted(texts)] == [
        row[-1] for row in expected
    ]
    assert all(store.get(missing_id) is None for missing_id in range(1_000, 1_100))
    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted(store_dir.glob("tokens-*.bin"))
    )
    assert np.frombuffer(shard_bytes, id_type).astype("<u4").tobytes() == b"".join(
        row[-1] for row in expected
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, path
):
    store = write_token_store(create_dataframe(spark, []), str(tmp_path), path)
    assert (
        store.get(1) is None
        and store.read(create_dataframe(spark, [(1, "a")])).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(create_dataframe(spark, [(1, "a")]), str(tmp_path), path)


@pytest.mark.parametrize(
    "in_spark, in_arrow", [("s3a", "s3"), ("s3", "s3"), ("hdfs", "hdfs")]
)
def test_open_accepts_spark_uri_schemes(tmp_path, monkeypatch, in_spark, in_arrow):
    # Map a fake remote URI to a local directory.
    mounts = {f"{in_arrow}://lake/store": (LocalFileSystem(), str(tmp_path))}
    monkeypatch.setattr(token_store, "FileSystem", SimpleNamespace(from_uri=mounts.get))
    (tmp_path / "manifest.json").write_text(
        '{"id_type": "<u2", "end_id": 2, "shard_tokens": [0], "part_keys": [0]}'
    )
    assert TokenStore.open(f"{in_spark}://lake/store").end_id == 2


def test_stored_tokens_query_matches_reference_tokenizer(spark, data_dir, path):
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in build_expected_layout(read_texts(data_dir), path, [2])
    ]
    assert_same_rows(queries.stored_tokens(spark, data_dir), expected)
