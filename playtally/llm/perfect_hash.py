"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Buckets hold two keys on average. Each bucket stores a *pilot*: a seed that maps all its keys to free slots or, if
negative, the bitwise complement of its only key's slot. This uses 16 bits per key, and n keys fill exactly n slots.
"""

from itertools import count

import numpy as np

from playtally.llm.arrays import mix64, lengths_to_offsets

PILOT = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def bucket_of(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each hash's bucket index, used to look up its pilot."""
    return (hashes % bucket_count(n_keys)).astype(np.int64)


def slot_of(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each hash's slot, given its pilot. A hash outside the key set maps to another key's slot."""
    return np.where(
        pilots < 0, ~pilots, (mix64(hashes ^ mix64(pilots)) % n_keys).astype(np.int64)
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct ``hashes`` to slots 0 to n - 1, placing the largest buckets first."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("the keys of a perfect hash function must be distinct")
    buckets = bucket_of(hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    hashes = hashes[np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT)
    is_occupied = np.zeros(n_keys, bool)

    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        seeds = count()
        while len(pending):
            pilots[pending] = next(seeds)
            slots = slot_of(
                hashes[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            candidates = np.flatnonzero(~is_occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros((len(candidates), size), bool)
            is_first_occurrence.flat[
                np.unique(slots[candidates], return_index=True)[1]
            ] = True
            assigned = candidates[is_first_occurrence.all(axis=1)]
            is_occupied[slots[assigned]] = True
            pending = np.delete(pending, assigned)

    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
