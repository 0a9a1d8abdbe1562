"""Apply byte-pair encoding (BPE) merges to words."""

import heapq
from array import array

import numpy as np

from playtally.llm.arrays import lengths_to_offsets

# Scanning once per merge is quadratic in word length, so words longer than this keep their ranks in a heap.
SHORT_WORD = 64


class MergeTable:
    """BPE merges in rank order, as rows of (left id, right id, merged id). A duplicate pair uses its last rank."""

    def __init__(self, merges: np.ndarray):
        self._merged = merges[:, 2]
        self._no_merge = len(merges)
        self._rank_of = {
            left << 32 | right: rank
            for rank, (left, right, _) in enumerate(merges.tolist())
        }
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array(
            [*map(self._rank_of.get, pairs), self._no_merge], np.int32
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word of a ragged array until no merge applies: lowest rank first, and leftmost on ties."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        merged = np.full(len(symbols), -1, np.int32)
        self._merge_short(
            symbols,
            starts[lengths <= SHORT_WORD],
            lengths[lengths <= SHORT_WORD],
            merged,
        )
        for word in np.flatnonzero(lengths > SHORT_WORD):
            merged[offsets[word] : offsets[word + 1]] = self._merge_long(
                symbols[offsets[word] : offsets[word + 1]]
            )
        return merged[merged >= 0], lengths_to_offsets(merged >= 0)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_merge
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge short words into ``out`` using contiguous rank arrays with one row per word.

        ``ranks[w, i]`` is the rank of the boundary after ``tokens[w, i]``. Words with the same token count are
        processed in one vectorised step: find the minimum rank, delete that boundary and update the adjacent ranks.
        They then have one token fewer, and are batched with the words that started at that length.
        """
        max_length = int(lengths.max(initial=0))
        word_starts, tokens, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_length), np.int32
        )
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_tokens = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full(new_tokens.shape, self._no_merge, np.int32)
            new_ranks[:, :-1] = self._rank(new_tokens[:, :-1], new_tokens[:, 1:])
            word_starts = np.append(word_starts, new_starts)
            tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == self._no_merge
            out[word_starts[done, None] + np.arange(width)] = tokens[done]
            word_starts, tokens, ranks, merge_pos, min_ranks = (
                values[~done]
                for values in (word_starts, tokens, ranks, merge_pos, min_ranks)
            )

            keep_mask = np.arange(width) != merge_pos[:, None]
            tokens, ranks = (
                values[keep_mask].reshape(len(merge_pos), width - 1)
                for values in (tokens, ranks)
            )
            tokens[np.arange(len(merge_pos)), merge_pos] = self._merged[min_ranks]
            for boundary in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                ranks[row, boundary[row]] = self._rank(
                    tokens[row, boundary[row]], tokens[row, boundary[row] + 1]
                )

    def _merge_long(self, symbols: np.ndarray) -> array:
        """Merge one long word using a heap. Return each token's id at its start position and -1 elsewhere."""
        tokens, length = array("i", symbols), len(symbols)
        prev_pos = array("i", range(-1, length))
        next_pos = array("i", range(1, length + 1))

        def rank_at(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == length:
                return None
            return self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = sorted(
            rank * length + pos
            for pos in range(length)
            if (rank := rank_at(pos)) is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            if rank_at(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := rank_at(neighbour)) is not None:
                    heapq.heappush(heap, rank * length + neighbour)
        return tokens
