"""Tokenizer loading and text encoding with a word-level cache, so each distinct word is encoded once."""

import gc
import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally.llm.arrays import (
    binary_array,
    to_ragged_bytes,
    list_array,
    to_ragged_array,
    lengths_to_offsets,
    release_memory,
    split_ranges_by_size,
)

_Built = TypeVar("_Built")
_EncodeWords = Callable[[pa.Array], pa.Array]

# Token IDs and their decoded text use several times more memory than other results, so use smaller chunks.
ENCODE_BYTES = 2 << 20

_MEMO_BYTES = 24 << 20
_JOINED_BYTES = 2_048
_WORD_BATCH_BYTES = 256 << 10

# UTF-8 lead bytes of all non-ASCII Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Tokenizer steps that never use context across the space before a word.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array of token IDs into binary values of little-endian uint32."""
    return binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets).cast(pa.binary())


class WorkerLocal(Generic[_Built]):
    """An object that ``build`` creates lazily from a tokenizer file, once per Python worker.

    The file is read on the driver and broadcast; its size depends only on the vocabulary.
    """

    def __init__(self, spark: SparkSession, path: str, build: Callable[[str], _Built]):
        self._build = build
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def get(self) -> _Built:
        """Return this worker's instance, which is cached for the lifetime of the broadcast."""
        cache = self._shared.value
        if "built" not in cache:
            # A previous job's tokenizer may not have been garbage collected yet.
            gc.collect()
            cache["built"] = self._build(cache["definition"])
        return cache["built"]


class WordCache:
    """A size-bounded cache of token IDs by word.

    A word includes its leading space. If the tokenizer may use context across that space, whole texts are cached.
    """

    def __init__(self, config: dict):
        self._cuts_words = _is_wordwise(config)
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[list(_WHITESPACE_LEAD_BYTES)] = False
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, encode_words: _EncodeWords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a ragged array of token IDs, calling ``encode_words`` only on cache misses."""
        release_memory()
        data, text_offsets = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            spaces = np.flatnonzero(data[:-1] == 0x20)
            is_boundary[spaces] = self._starts_word[data[spaces + 1]]
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = to_ragged_array(
            self._recall(words.dictionary, encode_words).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _recall(self, words: pa.Array, encode_words: _EncodeWords) -> pa.Array:
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = split_ranges_by_size(
            pc.binary_length(misses).to_numpy(), _WORD_BATCH_BYTES
        )
        encoded = [
            encode_words(misses[start:end].cast(pa.large_string()))
            for start, end in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        token_ids = self._ids.take(cache_indices)
        # Frequent words tend to be cached first, so evict the newer half.
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return token_ids


class LibraryEncoder:
    """An encoder backed by the ``tokenizers`` library, with no special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Each Spark task gets a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(config)
        self._memo = WordCache(config)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a ragged array of token IDs."""
        return self._memo.encode(
            texts, self._one_by_one if self._token_bytes is None else self._joined
        )

    def _ids(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        return self._ids(words.to_pylist())

    def _joined(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words, then recover the word boundaries from the tokens' byte lengths."""
        data, offsets = to_ragged_bytes(words)
        joins_previous = pc.match_substring_regex(words, r"^ [\pL\pN\pP]").to_numpy(
            zero_copy_only=False
        )
        joins_previous &= np.diff(offsets[:-1] // _JOINED_BYTES, prepend=-1) == 0
        chunks = binary_array(data, np.append(offsets[:-1][~joins_previous], len(data)))
        ids, _ = to_ragged_array(self._ids(chunks.cast(pa.large_string()).to_pylist()))
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] != "Sequence":
        return [step]
    return [
        leaf
        for child in step.get("normalizers", step.get("pretokenizers"))
        for leaf in _flatten_steps(child)
    ]


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding word by word is known to give the same token IDs as encoding the whole text."""
    first, *rest = _flatten_steps(config["pre_tokenizer"]) or [{"type": None}]
    uses_builtin_regex = first["type"] == "ByteLevel" and first["use_regex"]
    uses_word_split = (
        first.get("pattern") == _WORDWISE_SPLIT
        and first["behavior"] == "Removed"
        and first["invert"]
    )
    return (
        (uses_builtin_regex or uses_word_split)
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in _flatten_steps(config["normalizer"])
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by ID, or None if the tokens may not cover the input bytes exactly."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    if (
        not _is_wordwise(config)
        or config["normalizer"]
        or pre_tokenizer["type"] != "ByteLevel"
    ):
        return None
    has_affix = (
        model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
        or pre_tokenizer["add_prefix_space"]
    )
    if (
        model["type"] != "BPE"
        or has_affix
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
