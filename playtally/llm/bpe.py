"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the ``tokenizers`` library.

This module implements merging and decoding. The library is used only for normalization and pre-tokenization,
because its Unicode tables define what counts as a letter. Rows are encoded within their partition, with no shuffle.

All three operators return one row per input row, so duplicate rows and null ids pass through and empty input gives
empty output. Null text is treated as empty and has no tokens. Texts are never truncated. Other columns are ignored.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playtally.llm.arrays import (
    iter_chunks,
    list_array,
    list_lengths,
    to_ragged_array,
    lengths_to_offsets,
    split_ranges_by_size,
)
from playtally.llm.merges import MergeTable
from playtally.llm.tokenizing import (
    ENCODE_BYTES,
    WorkerLocal,
    WordCache,
    pack_ids,
    sanitised_text,
)

_IDS_PER_BATCH = 1 << 20
_CODE_POINTS = 0x110000
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``text``, returning ``doc_id`` and ``ids``. Special tokens in the text are recognized; none are added."""
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENCODE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": list_array(*codec.get().encode(chunk["text"])),
                }
            )

    return docs.select("doc_id", sanitised_text()).mapInArrow(
        encode_batches, _output_schema(docs, "ids array<int>")
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Special tokens are kept; null and unknown ids are skipped."""
    codec = _broadcast_codec(encoded, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_ranges_by_size(
                list_lengths(batch["ids"]), _IDS_PER_BATCH
            ):
                texts = codec.get().decode(*to_ragged_array(batch["ids"][start:end]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": texts}
                )

    return encoded.selectExpr("doc_id", "array_compact(ids) AS ids").mapInArrow(
        decode_batches, _output_schema(encoded, "text string")
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in a single pass.

    Returns ``doc_id``, ``n_tokens``, ``ids`` as little-endian 32-bit binary, and the ``decoded`` text.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENCODE_BYTES):
            ids, offsets = codec.get().encode(chunk["text"])
            columns = [
                chunk["doc_id"],
                np.diff(offsets),
                pack_ids(ids, offsets),
                codec.get().decode(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    schema = _output_schema(docs, "n_tokens bigint, ids binary, decoded string")
    return docs.select("doc_id", sanitised_text()).mapInArrow(
        round_trip_batches, schema
    )


class Codec:
    """BPE encoder and decoder for a single tokenizer, operating on Arrow arrays."""

    def __init__(self, definition: str):
        config = _validate_config(json.loads(definition))
        model = config["model"]
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_ids = _ids_by_code_point(vocabulary, "")
        self._final_ids = _ids_by_code_point(
            vocabulary, model.get("end_of_word_suffix") or ""
        )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._is_byte_level = config["decoder"] is not None
        to_bytes = _ByteAlphabet().spell if self._is_byte_level else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | self._special).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self._is_known = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        self._memo = WordCache(config)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a ragged array of token ids."""
        return self._memo.encode(texts, self._encode_words)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a ragged array of token ids. Tokens are joined with spaces if no decoder is configured."""
        is_known = self._is_known[ids.clip(-1, len(self._spellings))]
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        tokens = list_array(self._spellings.take(ids), offsets)
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pieces, piece_offsets, special_ids = [], [0], {}
        for word in words.to_pylist():
            for index, part in enumerate(self._special_pattern.split(word)):
                if index % 2:
                    # Use a single-symbol placeholder for the special token.
                    special_ids[len(pieces)] = self._special[part]
                    pieces.append(" ")
                elif part:
                    pieces += self._split(part)
            piece_offsets.append(len(pieces))

        offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        ids, offsets = self._merges.apply(
            symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]
        )
        return list_array(ids, offsets[piece_offsets])


class _ByteAlphabet:
    """Byte-level BPE alphabet: visible Latin-1 bytes map to themselves, the rest to code points from U+0100."""

    def __init__(self):
        remapped = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        self._bytes = {
            chr(256 + remapped.index(byte) if byte in remapped else byte): byte
            for byte in range(256)
        }

    def spell(self, token: str) -> bytes:
        return (
            bytes(map(self._bytes.get, token))
            if self._bytes.keys() >= set(token)
            else token.encode()
        )


def _ids_by_code_point(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of its character plus ``suffix``, or -1 if out of vocabulary."""
    ids = np.full(_CODE_POINTS, -1, np.int32)
    for token, token_id in vocabulary.items():
        if token and token[1:] == suffix:
            ids[ord(token[0])] = token_id
    return ids


def _validate_config(config: dict) -> dict:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in config["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses unsupported features: {', '.join(unsupported)}"
        )
    return config


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> WorkerLocal[Codec]:
    _validate_config(json.loads(Path(tokenizer_path).read_text("utf-8")))
    return WorkerLocal(df.sparkSession, tokenizer_path, Codec)


def _output_schema(df: DataFrame, columns_ddl: str) -> str:
    return f"doc_id {df.select('doc_id').dtypes[0][1]}, {columns_ddl}"
