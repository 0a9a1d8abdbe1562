"""Link strings at edit distance 1 without pairwise comparison, using symmetric deletion.

A deletion variant is a string with the character at one position removed; position 0 means no deletion. Two
strings differ by a substitution if deleting the same position gives the same variant, and by an insertion if
one is a variant of the other. Each variant has at most one source string per position and alphabet character,
so the group of strings sharing a variant is never large.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.sources.sizing import estimate_num_partitions

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DELETION_VARIANT = np.dtype([("hash", "<u8"), ("id", "<i8"), ("position", "<i4")])
_VARIANTS_PER_BUCKET = 1_500_000
_CHARACTERS_AT_ONCE = 500_000


def one_edit_links(texts: DataFrame, column: str) -> DataFrame:
    """Return (``text``, ``partner``) edges that connect all distinct strings within one edit of each other.

    An edit inserts, deletes or substitutes one code point and never involves an ASCII digit. Strings that share a
    deletion variant are linked to one representative, so the edge count grows linearly rather than quadratically.
    """
    texts = texts.select(
        F.col(column).alias("text"), F.xxhash64(column).alias("id")
    ).dropna()
    text = F.col("text")
    position = F.col("position")
    variant_window = Window.partitionBy("remainder")
    num_variants = texts.agg(F.sum(F.length(text) + 1)).first()[0] or 0
    buckets = estimate_num_partitions(
        texts.sparkSession, num_variants, _VARIANTS_PER_BUCKET
    )

    # Pack many hashes into each row to keep the main shuffle cheap. A hash collision only adds a false positive,
    # which the exact comparison removes.
    hashed_df = texts.mapInArrow(
        partial(_emit_deletion_variants, buckets=buckets),
        "bucket int, remainders binary",
    )
    matches_df = (
        hashed_df.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_hash_matches, "id bigint, position int")
    )
    candidates_df = matches_df.join(texts, "id")

    variants_df = candidates_df.withColumn("remainder", _delete_char_at(text, position))
    deletion_match = F.min(F.when(position == 0, text)).over(variant_window)
    substitution_match = F.min(text).over(Window.partitionBy("remainder", "position"))
    return variants_df.select(
        "text", F.coalesce(deletion_match, substitution_match).alias("partner")
    ).filter(text != F.col("partner"))


def _emit_deletion_variants(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _CHARACTERS_AT_ONCE
        )
        for start, size in zip(*_find_runs(chunk_ids)):
            variants = _hash_deletion_variants(batch.slice(start, size))
            bucket_ids = (variants["hash"] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket_ids)
            run_starts, _ = _find_runs(bucket_ids[order])
            payloads = [
                part.tobytes()
                for part in np.split(variants.take(order), run_starts[1:])
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[run_starts]],
                    "remainders": pa.array(payloads, pa.binary()),
                }
            )


def _hash_deletion_variants(texts: pa.RecordBatch) -> np.ndarray:
    """Hash the deletion variants for position 0 and every non-digit position.

    A hash is the sum of one term per (character, position) pair. Two prefix sums, one at the original positions and
    one shifted left by one, give every variant's hash without rescanning the string for each character.
    """
    code_points = np.frombuffer(
        "".join(texts["text"].to_pylist()).encode("utf-32-le"), "<u4"
    )
    ids = texts["id"].to_numpy()
    lengths = pc.utf8_length(texts["text"]).to_numpy()
    ends = np.cumsum(lengths)
    row_indices = np.repeat(np.arange(len(texts)), lengths)
    starts = ends - lengths
    offsets = np.arange(len(code_points)) - starts[row_indices]
    prefix = _prefix_hashes(code_points, offsets + 1)
    shifted_prefix = _prefix_hashes(code_points, offsets)

    delete_indices = np.flatnonzero((code_points < ord("0")) | (code_points > ord("9")))
    row_indices = row_indices[delete_indices]
    variant_hashes = (
        prefix[delete_indices]
        - shifted_prefix[delete_indices + 1]
        + (shifted_prefix[ends] - prefix[starts])[row_indices]
    )
    variants = np.zeros(len(texts) + len(delete_indices), _DELETION_VARIANT)
    variants["hash"] = np.concatenate([prefix[ends] - prefix[starts], variant_hashes])
    variants["id"] = np.concatenate([ids, ids[row_indices]])
    variants["position"][len(texts) :] = offsets[delete_indices] + 1
    return variants


def _prefix_hashes(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the prefix sums, starting at 0, of the SplitMix64 hashes of each (code point, position) pair."""
    bits = positions.astype(np.uint64) << np.uint64(32) | code_points
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(factor)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(bits)])


def _find_hash_matches(bucket: pa.Table) -> pa.Table:
    """Return the ``id`` and ``position`` of variants that share a hash with a variant of another string."""
    variants = np.frombuffer(
        b"".join(bucket["remainders"].to_pylist()), _DELETION_VARIANT
    )
    variants = variants.take(np.argsort(variants["hash"]))
    (run_starts, run_lengths), ids = _find_runs(variants["hash"]), variants["id"]
    has_match = np.repeat(
        np.minimum.reduceat(ids, run_starts) != np.maximum.reduceat(ids, run_starts),
        run_lengths,
    )
    return pa.table({"id": ids[has_match], "position": variants["position"][has_match]})


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(values))


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
