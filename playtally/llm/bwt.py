"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and also produces the longest common prefix (LCP) array, as in Egidi and
Manzini (2017). Symbols are byte values plus one. Every string ends with terminator symbol 0, and terminators sort
in the order of their strings.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import changes, lengths_to_offsets, find_runs

MAX_SHARD_SYMBOLS = 1 << 20


class MergeResult(NamedTuple):
    """Result of merging per-shard BWTs.

    ``interleave`` holds global row indices across all shards, in suffix order.
    ``common`` is the LCP array: the length of the prefix each suffix shares with the previous one.
    """

    interleave: np.ndarray
    common: np.ndarray


def add_terminators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert a ragged byte array to symbols, appending a terminator to each string."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a single shard."""
    num_symbols = len(symbols)
    is_terminator = symbols == 0
    if num_symbols > MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    ranks = np.where(
        is_terminator,
        np.cumsum(is_terminator) - 1,
        symbols.astype(np.int64) + is_terminator.sum(),
    ).astype(np.uint64)
    position_bits = (num_symbols - 1).bit_length()
    depth = 1
    while True:
        # Pack the position and as many ranks as fit into one sort key, so each pass multiplies the depth.
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(depth, ranks_per_key * depth, depth):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        keys = np.sort(keys << position_bits | np.arange(num_symbols, dtype=np.uint64))
        suffix_array = (keys & (1 << position_bits) - 1).astype(np.int64)
        is_new_rank = changes(keys >> position_bits)
        if is_new_rank.all():
            return symbols[suffix_array - 1], suffix_array
        ranks[suffix_array], depth = np.cumsum(is_new_rank) - 1, depth * ranks_per_key


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergeResult:
    """Interleave the shards' rows by the first ``depth`` symbols of their suffixes, using only the BWTs.

    Rows are initially grouped into blocks by first symbol. Each pass splits a block by the blocks of its rows'
    successors, doubling the sorted prefix length. Each shard's rows are already sorted within a block, so the merge
    preserves their relative order. Singleton blocks are skipped in later passes.
    LCP values in ``common`` are capped at ``depth``.
    """
    shard_successors = [np.argsort(symbols, kind="stable") for symbols in transforms]
    shard_offsets = lengths_to_offsets([len(symbols) for symbols in transforms])
    first_symbols = np.concatenate(
        [symbols[rows] for symbols, rows in zip(transforms, shard_successors)]
    )
    successors = np.concatenate(
        [rows + start for rows, start in zip(shard_successors, shard_offsets)]
    ).astype(np.int32)

    interleave = np.argsort(first_symbols, kind="stable")
    block_ids = np.empty(len(first_symbols), np.int32)
    active_positions = np.arange(len(first_symbols))
    keys = np.where(
        first_symbols[interleave] == 0, -1 - active_positions, first_symbols[interleave]
    )
    passes, prefix_length = [], 1
    while True:
        run_starts, run_lengths = find_runs(keys)
        block_ids[interleave[active_positions]] = np.repeat(
            active_positions[run_starts], run_lengths
        )
        active_positions = active_positions[np.repeat(run_lengths > 1, run_lengths)]
        passes.append((prefix_length, block_ids.copy(), successors))
        if prefix_length >= depth or not len(active_positions):
            break
        rows = interleave[active_positions]
        keys = block_ids[rows].astype(np.int64) << 32 | block_ids.take(successors[rows])
        sort_order = np.argsort(keys, kind="stable")
        interleave[active_positions], keys = rows[sort_order], keys[sort_order]
        successors = successors.take(successors)
        prefix_length = 2 * prefix_length

    # Adjacent rows that shared a block in a pass have a common prefix of that pass's length.
    # Add it to their LCP and continue comparing from their successors.
    lcp = np.zeros(len(first_symbols), np.int32)
    left = interleave[:-1].copy()
    right = interleave[1:].copy()
    for length, block_ids, successors in reversed(passes):
        matches = np.flatnonzero(block_ids[left] == block_ids[right])
        lcp[matches + 1] += length
        left[matches], right[matches] = (
            successors[left[matches]],
            successors[right[matches]],
        )
    return MergeResult(interleave, np.minimum(lcp, depth))
