"""Repeated passage removal using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full block. The blocks
are indexed by hash and probed with the rolling hash at every position. A probe that matches an earlier block is a
*hit*. Hits on the same diagonal (document, source and shift) are chained, then extended in both directions against
the source text. Hashes only generate candidates: a passage is removed only after a word-by-word comparison.

A *hot* block, which occurs more than `_MAX_BLOCK_OCCURRENCES` times, would produce a quadratic number of pairs.
The full windows around it are indexed instead, and each is matched to its previous occurrence. This still finds
every repeat and avoids the skew of one text being the source for many others.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import cells
from playtally.llm.arrays import (
    changes,
    iter_chunks,
    extract_spans,
    list_lengths,
    to_ragged_array,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    split_ranges_by_size,
    struct_list_array,
    merge_spans_by_row,
    merge_spans,
    window_hashes,
    remove_spans,
)
from playtally.llm.corpus import Corpus
from playtally.llm.sieve import join_on_doc_id
from playtally.llm.words import Words
from playtally.llm.workspace import Workspace
from playtally.sources.scratch import materialize

_MAX_BLOCK_OCCURRENCES = 8
_BUCKET_TEXT_BYTES = 6 << 20
_BUCKET_WINDOWS = 500_000
_CHAIN_WORDS = 256
_WORDS_PER_BATCH = 1 << 19

_PROBE = np.dtype([("key", "<u4"), ("doc_id", "<i8"), ("at", "<i4")])
_WINDOW = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("at", "<i4")])
# Sentinel probe position that a chunk uses to flag a key as hot within that chunk.
_HOT_BLOCK_MARKER = -1
# Candidate match: words ``start`` to ``end``, offset by ``shift`` in the source. A hot probe is encoded as a self-hit.
_HIT = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("source_id", "<i8"),
        ("shift", "<i4"),
    ]
)
_HIT_SCHEMA = "doc_id bigint, start int, end int, source_id bigint, shift int"
_RESULT_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
    repeats array<struct<start: bigint, end: bigint, source_id: bigint, source_start: bigint>>"""


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every run of ``window`` words that also starts earlier in the same text or in one with a smaller id.

    Returns one row per document with ``doc_id``, the remaining ``text`` (layout preserved), ``n_words``,
    ``n_removed`` and the exact ``repeats`` that were removed: words ``start`` up to ``end`` equal those of
    ``source_id`` from ``source_start``. Matching uses the original input, so a passage's first occurrence is kept.

    Null text is treated as empty. Texts shorter than the window are unchanged, and long texts are searched in full.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text. Empty input returns
    no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus, block = Corpus.of(docs), (window + 1) // 2
    margin = window - block
    is_self_hit = (F.col("doc_id") == F.col("source_id")) & (F.col("shift") == 0)

    with Workspace(docs.sparkSession) as workspace:
        buckets = corpus.parts(_BUCKET_TEXT_BYTES)
        probes = cells.emit_and_route(
            corpus.texts, partial(_emit_probes, block=block), buckets
        )
        hits = workspace.table(
            cells.apply_by_bucket(
                probes, partial(_match_blocks, block=block), _HIT_SCHEMA, buckets
            ),
            "hits",
        )
        hits = hits.filter(~is_self_hit).union(
            _find_hot_block_hits(
                corpus, hits.filter(is_self_hit), window, margin, workspace
            )
        )

        chains = hits.groupBy(
            "doc_id", "source_id", "shift", F.floor(F.col("start") / _CHAIN_WORDS)
        ).agg(
            (F.min("start") - margin).alias("start"),
            (F.max("end") + margin).alias("end"),
        )
        requested_spans = F.collect_list(
            F.struct("doc_id", "start", "end", "shift")
        ).alias("wanted")
        requests = (
            chains.groupBy("source_id")
            .agg(requested_spans)
            .withColumnRenamed("source_id", "doc_id")
        )
        passages = join_on_doc_id(
            corpus.texts, workspace.table(requests, "requests"), "inner"
        ).mapInArrow(
            _extract_source_passages,
            "doc_id bigint, start bigint, source_id bigint, shift int, words binary",
        )
        passage_list = F.collect_list(
            F.struct("start", "source_id", "shift", "words")
        ).alias("quotes")
        passages = materialize(passages.groupBy("doc_id").agg(passage_list), "quotes")

    return join_on_doc_id(corpus.texts, passages).mapInArrow(
        lambda batches: (
            _extend_and_remove_matches(chunk, window) for chunk in iter_chunks(batches)
        ),
        _RESULT_SCHEMA,
    )


def _positions(
    words: Words, chunk: pa.RecordBatch, word_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Map ascending chunk-level ``word_indices`` to their ``doc_id`` and position ``at`` within the document."""
    counts_per_doc = np.diff(np.searchsorted(word_indices, words.offsets))
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts_per_doc)
    doc_offsets = np.repeat(words.offsets[:-1], counts_per_doc)
    return {"doc_id": doc_ids, "at": word_indices - doc_offsets}


def _make_hits(
    targets: np.ndarray, sources: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    span_fields = {
        "doc_id": targets["doc_id"],
        "start": targets["at"],
        "end": targets["at"] + length,
    }
    return cells.make_records(
        _HIT,
        **span_fields,
        source_id=sources["doc_id"],
        shift=sources["at"] - targets["at"],
    )


def _pack_final_hits(hits: np.ndarray, buckets: int) -> pa.RecordBatch:
    return cells.pack_records(
        hits,
        cells.hash_to_bucket(mix64(hits["doc_id"]), buckets),
        buckets,
        settled=True,
    )


def _emit_probes(
    chunk: pa.RecordBatch, block: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit the hash of the ``block`` words at every position. Probes at multiples of ``block`` also form the index."""
    words = Words(chunk["text"])
    word_indices = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - block + 1, 0)
    )
    keys = window_hashes(words.hashes(), block)[word_indices]
    probes = cells.make_records(
        _PROBE, key=keys, **_positions(words, chunk, word_indices)
    )

    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[_MAX_BLOCK_OCCURRENCES:][
            sorted_keys[_MAX_BLOCK_OCCURRENCES:]
            == sorted_keys[:-_MAX_BLOCK_OCCURRENCES]
        ]
    )
    is_hot = pc.is_in(keys, value_set=pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    records = np.concatenate(
        [
            probes.compress(~is_hot),
            cells.make_records(_PROBE, key=hot_keys, at=_HOT_BLOCK_MARKER),
        ]
    )
    yield cells.pack_records(
        records,
        cells.hash_to_bucket(np.concatenate([keys[~is_hot], hot_keys]), buckets),
        buckets,
    )
    yield _pack_final_hits(_make_hits(probes[is_hot], probes[is_hot], block), buckets)


def _match_blocks(bucket: pa.Table, block: int) -> pa.Table:
    probes = cells.unpack(bucket, _PROBE)
    packed_keys = np.sort(
        probes["key"].astype(np.uint64) << 32 | np.arange(len(probes), dtype=np.uint64)
    )
    _, sizes = find_runs(packed_keys >> 32)
    probes = probes.take(
        (packed_keys[np.repeat(sizes > 1, sizes)] & 0xFFFFFFFF).astype(np.int64)
    )

    run_starts, sizes = find_runs(probes["key"])
    group = parent_indices(sizes)
    is_marker = probes["at"] == _HOT_BLOCK_MARKER
    is_hot = (
        (sizes > _MAX_BLOCK_OCCURRENCES)
        | (np.bincount(group, is_marker, len(sizes)) > 0)
    )[group]
    indexed = np.flatnonzero(~is_hot & (probes["at"] % block == 0))
    sources = probes.take(np.repeat(indexed, sizes[group[indexed]]))
    targets = probes.take(
        concat_ranges(run_starts[group[indexed]], sizes[group[indexed]])
    )
    is_same_doc = targets["doc_id"] == sources["doc_id"]
    is_later = np.where(
        is_same_doc,
        targets["at"] > sources["at"],
        targets["doc_id"] > sources["doc_id"],
    )

    hot_probes = probes[is_hot & ~is_marker]
    hits = [
        _make_hits(targets[is_later], sources[is_later], block),
        _make_hits(hot_probes, hot_probes, block),
    ]
    return cells.records_to_table(
        np.concatenate([*hits, cells.unpack(bucket, _HIT, settled=True)])
    )


def _find_hot_block_hits(
    corpus: Corpus, crowded: DataFrame, window: int, margin: int, workspace: Workspace
) -> DataFrame:
    """Return a hit for each window that contains a hot block and has an earlier duplicate."""
    region = F.floor(F.col("start") / window).alias("stretch")
    regions = crowded.select("doc_id", region).repartition("doc_id").distinct()
    regions = workspace.table(
        regions.groupBy("doc_id").agg(F.collect_list("stretch").alias("stretches")),
        "stretches",
    )
    buckets = (
        regions.agg(F.sum(F.size("stretches"))).first()[0] or 0
    ) * window // _BUCKET_WINDOWS + 1
    texts = workspace.table(join_on_doc_id(corpus.texts, regions, "inner"), "crowded")
    windows = cells.emit_and_route(
        texts, partial(_index_windows, window=window, margin=margin), buckets
    )
    return cells.apply_by_bucket(
        windows, partial(_match_windows, window=window), _HIT_SCHEMA
    )


def _link_duplicate_windows(
    windows: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window per key, and hits linking every other window to its previous occurrence.

    Consecutive hits on the same diagonal are merged into one.
    """
    windows = windows.take(np.lexsort((windows["at"], windows["doc_id"])))
    key_order = np.argsort(windows["key"], kind="stable")
    prev_idx = np.empty(len(windows), np.int64)
    prev_idx[key_order] = np.where(
        changes(windows["key"][key_order]), -1, np.roll(key_order, 1)
    )
    targets = windows.compress(prev_idx >= 0)
    sources = windows.take(prev_idx[prev_idx >= 0])
    row_idx = np.arange(len(targets))
    run_starts, lengths = find_runs(
        targets["doc_id"],
        targets["at"] - row_idx,
        sources["doc_id"],
        sources["at"] - row_idx,
    )
    return windows.compress(prev_idx < 0), _make_hits(
        targets[run_starts], sources[run_starts], lengths + window - 1
    )


def _index_windows(
    chunk: pa.RecordBatch, window: int, margin: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    words, (regions, offsets) = Words(chunk["text"]), to_ragged_array(
        chunk["stretches"]
    )
    doc_idx = parent_indices(np.diff(offsets))
    window_counts = np.maximum(words.counts - window + 1, 0)[doc_idx]
    relative_bounds = regions * window - margin, (regions + 1) * window
    bounds = (
        words.offsets[doc_idx] + bound.clip(0, window_counts)
        for bound in relative_bounds
    )
    starts, ends = merge_spans(*bounds)
    word_indices = concat_ranges(starts, ends - starts)
    keys = window_hashes(words.hashes(), window)[word_indices]
    first_windows, hits = _link_duplicate_windows(
        cells.make_records(_WINDOW, key=keys, **_positions(words, chunk, word_indices)),
        window,
    )
    yield cells.pack_records(
        first_windows, cells.hash_to_bucket(first_windows["key"], buckets), buckets
    )
    yield _pack_final_hits(hits, buckets)


def _match_windows(bucket: pa.Table, window: int) -> pa.Table:
    _, hits = _link_duplicate_windows(cells.unpack(bucket, _WINDOW), window)
    return cells.records_to_table(
        np.concatenate([hits, cells.unpack(bucket, _HIT, settled=True)])
    )


def _extract_source_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the source passage for each chain of hits, keyed by the later document's id."""
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        source_idx = parent_indices(list_lengths(chunk["wanted"]))
        doc_id, start, end, shift = (
            field.to_numpy() for field in chunk["wanted"].flatten().flatten()
        )
        start = np.maximum(start, np.maximum(-shift, 0)).astype(np.int64)
        start_idx = words.offsets[source_idx] + start + shift
        end_idx = words.offsets[source_idx] + np.minimum(
            end + shift, words.counts[source_idx]
        )
        source_id = chunk["doc_id"].take(source_idx)
        rows = pa.record_batch(
            {"doc_id": doc_id, "start": start, "source_id": source_id, "shift": shift}
        )
        for low, high in split_ranges_by_size(end_idx - start_idx, _WORDS_PER_BATCH):
            passages = extract_spans(
                words.data,
                words.starts[start_idx[low:high]],
                words.ends[end_idx[low:high] - 1],
            )
            yield rows[low:high].append_column("words", passages)


def _find_matching_runs(
    words: Words, text: np.ndarray, start: np.ndarray, passages: pa.Array, window: int
) -> np.ndarray:
    """Find the maximal runs of at least ``window`` words where a source passage matches its target document.

    ``text`` holds each passage's target document index. Returns rows of (passage index, start, end).
    """
    source_words = Words(passages)
    lengths = np.minimum(source_words.counts, words.counts[text] - start)
    target_words = words.take(concat_ranges(words.offsets[text] + start, lengths))
    is_match = pc.equal(
        target_words,
        source_words.take(concat_ranges(source_words.offsets[:-1], lengths)),
    ).to_numpy(zero_copy_only=False)
    passage_idx = parent_indices(lengths)
    positions = concat_ranges(start, lengths)
    run_starts, sizes = find_runs(passage_idx, is_match)
    return np.column_stack(
        [passage_idx[run_starts], positions[run_starts], positions[run_starts] + sizes]
    )[is_match[run_starts] & (sizes >= window)]


def _extend_and_remove_matches(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words, doc_idx = Words(chunk["text"]), parent_indices(list_lengths(chunk["quotes"]))
    *numeric_fields, passages = chunk["quotes"].flatten().flatten()
    start, source_id, shift = (field.to_numpy() for field in numeric_fields)
    matches = [
        _find_matching_runs(
            words, doc_idx[low:high], start[low:high], passages[low:high], window
        )
        + (low, 0, 0)
        for low, high in split_ranges_by_size(
            pc.binary_length(passages).to_numpy(), 2 * _WORDS_PER_BATCH
        )
    ]
    passage_idx, starts, ends = np.vstack([np.empty((0, 3), np.int64), *matches]).T

    diagonals, diagonal_idx = np.unique(
        np.column_stack([doc_idx, source_id, shift])[passage_idx],
        axis=0,
        return_inverse=True,
    )
    diagonal_idx, starts, ends = merge_spans_by_row(diagonal_idx.ravel(), starts, ends)
    doc_idx, source_id, shift = diagonals[diagonal_idx].T
    repeats = struct_list_array(
        doc_idx,
        len(chunk),
        start=starts,
        end=ends,
        source_id=source_id,
        source_start=starts + shift,
    )

    doc_idx, starts, ends = merge_spans_by_row(doc_idx, starts, ends)
    start_idx = words.offsets[doc_idx] + starts
    end_idx = words.offsets[doc_idx] + ends
    # Remove each word together with its trailing whitespace.
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end_idx],
        words.byte_offsets[doc_idx + 1],
    )
    deduped_text = remove_spans(
        words.data, words.byte_offsets, words.starts[start_idx], byte_ends
    ).view(pa.string())
    n_removed = np.bincount(doc_idx, ends - starts, len(chunk)).astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": deduped_text,
            "n_words": words.counts,
            "n_removed": n_removed,
            "repeats": repeats,
        }
    )
