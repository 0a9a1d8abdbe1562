"""Column expressions and in-task array utilities for words delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    HASH_MULTIPLIER,
    binary_array,
    to_ragged_bytes,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_UP_TO_WORD_END = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def count_words(text: Column) -> Column:
    """Return the word count as a bigint, or 0 for null."""
    # One marker byte per word uses far less memory than an array. A sentinel word absorbs trailing whitespace.
    markers = F.regexp_replace(
        F.concat(F.coalesce(text, F.lit("")), F.lit(" .")), _UP_TO_WORD_END, "."
    )
    return (F.octet_length(markers) - 1).cast("bigint")


def single_spaced(text: Column) -> Column:
    """Collapse each whitespace run to a single space. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE, " ")


class Words:
    """A flat index of the words in a batch of texts. Text ``i`` has ``counts[i]`` words starting at ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = to_ragged_bytes(texts)
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        windows = uint64_windows(self.data)
        lengths = self.ends - self.starts

        def hash_lanes(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
            return mix64(
                (windows[positions] << unused_bits)
                + remaining_bytes.astype(np.uint64) * HASH_MULTIPLIER
            )

        hashes = hash_lanes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_lane_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_lane_counts)
        lane_offsets = 8 * concat_ranges(1, tail_lane_counts)
        tail_hashes = hash_lanes(
            self.starts[word_indices] + lane_offsets,
            lengths[word_indices] - lane_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_lane_counts)[:-1]
        )
        return hashes

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, boundaries).take(2 * indices)
