"""Repeated byte string removal using merged Burrows-Wheeler transforms (BWTs).

Building a single BWT of the whole corpus would shuffle every byte on every refinement pass. Instead, the corpus
is partitioned so that equal strings always end up in the same small merge:

1. A *window* is a substring of the minimum length. Its *anchor* is its minimizer, the smallest hash of its n-grams,
   so equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment with a unique anchor cannot contain a repeat. The rest are grouped by anchor, and identical segments
   are deduplicated into one string with a count.
3. Each task splits its segments into shards, computes each shard's BWT, and merges them. The longest common
   prefixes (LCP) in the merged order give the intervals of equal windows.
4. A *hot* anchor, which has too many distinct segments for one task, is searched recursively with longer n-grams.
   The n-gram eventually spans the whole window, so the recursion terminates without missing any repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import bwt, cells
from playtally.llm.arrays import (
    to_ragged_bytes,
    iter_chunks,
    uint64_windows,
    extract_spans,
    list_lengths,
    mix64,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    split_ranges_by_size,
    struct_list_array,
    merge_spans_by_row,
    window_hashes,
    remove_spans,
)
from playtally.llm.corpus import Corpus
from playtally.llm.sieve import join_on_doc_id
from playtally.llm.workspace import Workspace
from playtally.operators.joins import left_join
from playtally.sources.scratch import materialize

MAX_MIN_LENGTH = 10_000

_BUCKET_SEGMENTS = 250_000
_MERGE_BUCKET_BYTES = 2 << 20
_MERGE_BYTES = 128 << 10
_SHARD_SYMBOLS = 32 << 10
_SCAN_BITS = 15
_REACH_DIVISOR = 12

# ``twice`` flags a marker record, which represents occurrences that the emitting chunk already resolved as shared.
_ANCHOR = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("twice", "?"),
    ]
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, crowd_bytes: int = 512 << 10
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also starts at another position, even in the same text.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Returns
    one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept``
    bytes, which may end inside a UTF-8 character. ``crowd_bytes`` limits the segment bytes per anchor in a merge
    and does not affect the result.

    Null text is treated as empty. Short texts are unchanged, and long texts are searched in full. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the greatest text. Empty input returns no rows. Other
    columns are ignored.
    """
    if not 0 < min_length <= MAX_MIN_LENGTH:
        raise ValueError(f"min_length must be from 1 to {MAX_MIN_LENGTH}")
    corpus = Corpus.of(docs)
    texts = corpus.texts.withColumn("text", F.col("text").cast("binary"))
    weighted_corpus = Corpus(
        texts.withColumn("copies", F.lit(1).cast("bigint")),
        corpus.documents,
        corpus.size,
    )
    with Workspace(docs.sparkSession) as workspace:
        reach = min_length - min_length // 4
        spans = materialize(
            _find_repeated_spans(
                weighted_corpus, min_length, reach, crowd_bytes, workspace
            ),
            "spans",
        )
    return join_on_doc_id(texts, spans).mapInArrow(
        lambda batches: map(_remove_repeated_spans, iter_chunks(batches)),
        f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {_SPANS_TYPE}, kept binary",
    )


def _find_repeated_spans(
    corpus: Corpus, length: int, reach: int, crowd_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` that cover its repeated windows.

    ``reach`` is the number of candidate anchor positions per window.
    """
    buckets = corpus.parts(_BUCKET_SEGMENTS * (reach + 1) // 2)
    anchors = cells.emit_and_route(
        corpus.texts, partial(_emit_anchors, length=length, reach=reach), buckets
    )
    shared_anchors = cells.apply_by_bucket(
        anchors,
        _find_shared_anchors,
        "anchor bigint, doc_id bigint, start int, length int",
    )
    locations = F.collect_list(F.struct("anchor", "start", "length")).alias("shared")
    shared_anchors = (
        shared_anchors.repartition("doc_id").groupBy("doc_id").agg(locations)
    )
    segments = join_on_doc_id(
        corpus.texts, workspace.table(shared_anchors, "shared"), "inner"
    ).mapInArrow(
        _extract_segments,
        "anchor bigint, doc_id bigint, start int, copies bigint, text binary",
    )
    segments = workspace.table(
        segments.withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32))),
        "segments",
    )

    key_cols = ["anchor", "digest"]
    distinct_segments = segments.groupBy(*key_cols, "text").agg(
        F.sum("copies").alias("copies")
    )
    distinct_segments = workspace.table(distinct_segments, "distinct")
    anchor_sizes = workspace.table(
        distinct_segments.groupBy("anchor").agg(
            F.sum(F.octet_length("text")).alias("size")
        ),
        "sizes",
    )
    total_bytes, max_bytes = anchor_sizes.agg(F.sum("size"), F.max("size")).first()
    find_repeats = partial(
        _find_segment_repeats,
        length=length,
        buckets=(total_bytes or 0) // _MERGE_BUCKET_BYTES + 1,
    )

    if reach > 1 and (max_bytes or 0) > crowd_bytes:
        hot_anchors = workspace.table(
            anchor_sizes.filter(F.col("size") > crowd_bytes), "crowds"
        )
        flagged_segments = left_join(
            distinct_segments, hot_anchors, ["anchor"], stored=True
        )
        hot_segments = flagged_segments.filter("size IS NOT NULL").withColumn(
            "doc_id", F.monotonically_increasing_id()
        )
        hot_segments = workspace.table(hot_segments, "crowd")
        hot_corpus = Corpus.measured(hot_segments.select("doc_id", "text", "copies"))
        hot_repeats = _find_repeated_spans(
            hot_corpus, length, max(reach // _REACH_DIVISOR, 1), crowd_bytes, workspace
        )
        hot_repeats = hot_segments.join(hot_repeats, "doc_id").select(
            *key_cols, "copies", "spans"
        )
        repeats = find_repeats(flagged_segments.filter("size IS NULL")).union(
            hot_repeats
        )
    else:
        repeats = find_repeats(distinct_segments)

    repeats = workspace.table(repeats, "found")
    occurrences = left_join(
        segments.select(*key_cols, "doc_id", "start"),
        repeats,
        key_cols,
        rows_per_key="copies",
        stored=True,
    )
    occurrences = occurrences.select(
        "doc_id", "start", F.explode("spans").alias("span")
    )
    span = F.struct(
        *(
            (F.col("start") + F.col("span")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    return (
        occurrences.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("spans"))
    )


def _minimizers(
    data: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer position changes, and the anchor that applies from each."""
    ngram_size = length - reach + 1
    step = 1 << _SCAN_BITS
    position_mask = np.uint64(2 * step - 1)
    last_position = -1
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - length + 1, step):
        block = data[start : start + step + length - 1]
        if ngram_size < 8:
            hashes = window_hashes(mix64(block), ngram_size)
        else:
            hashes = window_hashes(
                uint64_windows(block)[:-7].copy(), ngram_size, covered=8
            )
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < reach:
            shift = min(covered, reach - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        run_starts, _ = find_runs(minima)
        positions = (minima[run_starts] & position_mask).astype(np.int64)
        is_new = start + positions != last_position
        change_points.append(start + run_starts[is_new])
        anchors.append(hashes[positions[is_new]])
        last_position = start + positions[-1]
    return np.concatenate(change_points), mix64(np.concatenate(anchors))


def _emit_anchors(
    chunk: pa.RecordBatch, length: int, reach: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = to_ragged_bytes(chunk["text"])
    change_points, anchors = _minimizers(data, length, reach)
    # The texts were scanned as one buffer. Split runs at each text's window range and drop cross-document windows.
    window_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.union1d(change_points, np.append(offsets, window_limits))
    doc_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    in_bounds = bounds[:-1] < window_limits[doc_idx]
    doc_idx = doc_idx[in_bounds]
    starts = bounds[:-1][in_bounds]
    ends = bounds[1:][in_bounds]
    anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]

    distinct_anchors, anchor_idx = np.unique(anchors, return_inverse=True)
    is_repeated = (
        np.bincount(
            anchor_idx, chunk["copies"].to_numpy()[doc_idx], len(distinct_anchors)
        )
        > 1
    )
    # In periodic text the same anchor recurs at short intervals. Merge its runs to avoid emitting a record for each.
    run_starts, sizes = find_runs(
        doc_idx, anchors, (starts - offsets[doc_idx]) // reach
    )
    segments = cells.make_records(
        _ANCHOR,
        anchor=anchors[run_starts],
        doc_id=chunk["doc_id"].to_numpy()[doc_idx[run_starts]],
        start=starts[run_starts] - offsets[doc_idx[run_starts]],
        length=ends[run_starts + sizes - 1] - starts[run_starts] + length - 1,
    )
    shared_segments = segments[is_repeated[anchor_idx[run_starts]]]
    markers = cells.make_records(
        _ANCHOR, anchor=distinct_anchors[is_repeated], twice=True
    )
    records = np.concatenate([segments[~is_repeated[anchor_idx[run_starts]]], markers])
    yield cells.pack_records(
        records,
        cells.hash_to_bucket(records["anchor"].astype(np.uint64), buckets),
        buckets,
    )
    yield cells.pack_records(
        shared_segments,
        cells.hash_to_bucket(mix64(shared_segments["doc_id"]), buckets),
        buckets,
        settled=True,
    )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    segments = cells.unpack(bucket, _ANCHOR)
    _, anchor_idx, counts = np.unique(
        segments["anchor"], return_inverse=True, return_counts=True
    )
    shared_segments = segments[(counts[anchor_idx] > 1) & ~segments["twice"]]
    return cells.records_to_table(
        np.concatenate([shared_segments, cells.unpack(bucket, _ANCHOR, settled=True)])
    ).drop_columns("twice")


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        (data, offsets), doc_idx = to_ragged_bytes(chunk["text"]), parent_indices(
            list_lengths(chunk["shared"])
        )
        anchor, start, length = (
            field.to_numpy() for field in chunk["shared"].flatten().flatten()
        )
        order = np.argsort(offsets[doc_idx] + start)
        for low, high in split_ranges_by_size(length[order], _MERGE_BUCKET_BYTES):
            indices = order[low:high]
            byte_starts = offsets[doc_idx[indices]] + start[indices]
            parent_docs = chunk.select(["doc_id", "copies"]).take(doc_idx[indices])
            texts = extract_spans(data, byte_starts, byte_starts + length[indices])
            columns = [
                anchor[indices],
                parent_docs["doc_id"],
                start[indices],
                parent_docs["copies"],
                texts,
            ]
            yield pa.record_batch(
                columns, ["anchor", "doc_id", "start", "copies", "text"]
            )


def _find_segment_repeats(segments: DataFrame, length: int, buckets: int) -> DataFrame:
    """Return the segments that contain repeated windows, with the ``spans`` those windows cover."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("anchor").combine_chunks()
        run_starts, _ = find_runs(bucket["anchor"].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(bucket["text"]).to_numpy(), run_starts)
        run_starts = np.append(run_starts, len(bucket))
        batches = (
            bucket[run_starts[low] : run_starts[high]]
            for low, high in split_ranges_by_size(sizes, _MERGE_BYTES)
        )
        return pa.concat_tables(_merge_and_search(batch, length) for batch in batches)

    segments = segments.select(
        "anchor",
        "digest",
        "copies",
        "text",
        F.pmod("anchor", F.lit(buckets)).alias("bucket"),
    )
    return cells.apply_by_bucket(
        segments,
        search_bucket,
        f"anchor bigint, digest binary, copies bigint, spans {_SPANS_TYPE}",
    )


def _merge_and_search(segments: pa.Table, length: int) -> pa.Table:
    segments = segments.sort_by("digest")
    data, offsets = to_ragged_bytes(segments["text"].combine_chunks())
    symbols = bwt.add_terminators(data, offsets)
    sizes = np.diff(offsets) + 1
    starts = lengths_to_offsets(sizes)
    bounds = [
        (starts[low], starts[high])
        for low, high in split_ranges_by_size(sizes, _SHARD_SYMBOLS)
    ]
    transforms, suffix_arrays = zip(
        *(bwt.transform(symbols[low:high]) for low, high in bounds)
    )
    interleave, lcp = bwt.merge(transforms, length)

    # Adjacent suffixes sharing a window-length prefix form an interval, which is a repeat if it has 2 or more copies.
    position = np.concatenate(
        [suffix_array + low for suffix_array, (low, _) in zip(suffix_arrays, bounds)]
    )[interleave]
    segment_idx = parent_indices(sizes)[position]
    is_window = position + length < starts[segment_idx + 1]
    interval = np.cumsum(lcp < length)[is_window]
    position = position[is_window]
    segment_idx = segment_idx[is_window]
    is_repeated = (
        np.bincount(interval, segments["copies"].to_numpy()[segment_idx])[interval] > 1
    )

    segment_idx, window_starts = (
        segment_idx[is_repeated],
        (position - starts[segment_idx])[is_repeated],
    )
    segment_idx, span_starts, span_ends = merge_spans_by_row(
        segment_idx, window_starts, window_starts + length
    )
    spans = struct_list_array(
        segment_idx, len(segments), start=span_starts, end=span_ends
    )
    return (
        segments.select(["anchor", "digest", "copies"])
        .append_column("spans", spans)
        .filter(list_lengths(spans) > 0)
    )


def _remove_repeated_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    (data, offsets), doc_idx = to_ragged_bytes(chunk["text"]), parent_indices(
        list_lengths(chunk["spans"])
    )
    doc_idx, starts, ends = merge_spans_by_row(
        doc_idx, *(field.to_numpy() for field in chunk["spans"].flatten().flatten())
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.bincount(doc_idx, ends - starts, len(chunk)).astype(
                np.int64
            ),
            "spans": struct_list_array(doc_idx, len(chunk), start=starts, end=ends),
            "kept": remove_spans(
                data, offsets, offsets[doc_idx] + starts, offsets[doc_idx] + ends
            ),
        }
    )
