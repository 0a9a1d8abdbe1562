"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Each chunk of texts hash-partitions its distinct shingles into buckets, along with their local document frequencies.
Each bucket sums these and emits only shingles that occur in multiple documents. The results are routed back to the
chunk's ``home`` group, keyed by its first document id, which holds the chunk's remaining counts. No text is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtally.llm import cells
from playtally.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    window_hashes,
)
from playtally.llm.corpus import Corpus
from playtally.llm.tokenizing import sanitised_text
from playtally.llm.words import Words

_BUCKET_TEXT_BYTES = 4 << 20
_VECTOR_SCHEMA = (
    "doc_id bigint, shingles array<bigint>, weights array<double>, private double, "
    "counts array<int>, private_count double"
)

# ``texts`` is the shingle's document frequency: chunk-local before aggregation and corpus-wide afterwards.
_POSTING = np.dtype(
    [
        ("shingle", "<u8"),
        ("home", "<i8"),
        ("row", "<u2"),
        ("count", "<u4"),
        ("texts", "<u8"),
    ]
)


def build_shingle_vectors(
    corpus: Corpus, shingle_words: int, min_share: float
) -> DataFrame:
    """Build TF-IDF vectors for documents that share at least ``min_share`` of their shingles with other documents.

    A shingle is ``shingle_words`` consecutive lowercased words, or the entire text if it is shorter. Its weight is its
    count times ``1 + ln((1 + documents) / (1 + document frequency))``. Returns ``doc_id``, the sorted hashes of its
    shared ``shingles``, their ``weights`` and ``counts``, and the total weight (``private``) and count
    (``private_count``) of its unshared shingles. Unshared shingles have the highest IDF, so a document's shared
    fraction by weight never exceeds its shared fraction by count.
    """
    texts = corpus.texts.select("doc_id", sanitised_text())
    buckets = corpus.parts(_BUCKET_TEXT_BYTES)
    postings = cells.emit_and_route(
        texts, partial(_emit_postings, width=shingle_words), buckets
    )
    aggregated = cells.apply_by_bucket(
        postings,
        partial(_count_document_frequencies, homes=buckets),
        cells.CELL_SCHEMA,
        buckets,
    )
    build_vectors = partial(
        _build_weighted_vectors, documents=corpus.documents, min_share=min_share
    )
    return cells.apply_by_bucket(
        cells.route_cells(aggregated, buckets), build_vectors, _VECTOR_SCHEMA
    )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order and the number of shingles per text."""
    words = Words(pc.utf8_lower(texts))
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = lengths_to_offsets(padded_counts)
    shingle_counts = np.maximum(padded_counts - width + 1, 0)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    return (
        window_hashes(padded_hashes, width)[
            concat_ranges(offsets[:-1], shingle_counts)
        ],
        shingle_counts,
    )


def _candidate_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate hashes, sorted by hash and then index. May include a few false positives."""
    index_bits = len(hashes).bit_length()
    keys = np.sort(hashes << index_bits | np.arange(len(hashes), dtype=np.uint64))
    _, run_lengths = find_runs(keys >> index_bits)
    indices = (
        keys[np.repeat(run_lengths > 1, run_lengths)] & (1 << index_bits) - 1
    ).astype(np.int64)
    rotated = hashes[indices] << index_bits | hashes[indices] >> 64 - index_bits
    return indices[np.argsort(rotated, kind="stable")]


def _emit_postings(
    chunk: pa.RecordBatch, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    hashes, shingle_counts = _shingle_hashes(chunk["text"], width)
    doc_ids = chunk["doc_id"].to_numpy()
    postings = cells.make_records(
        _POSTING,
        shingle=hashes,
        home=doc_ids[0],
        row=parent_indices(shingle_counts),
        count=1,
        texts=1,
    )

    indices = _candidate_duplicate_indices(hashes)
    is_first_occurrence = np.ones(len(postings), bool)
    is_first_occurrence[indices] = False
    run_starts, term_freqs = find_runs(hashes[indices], postings["row"][indices])
    indices = indices[run_starts]
    postings["count"][indices] = term_freqs
    run_starts, doc_freqs = find_runs(hashes[indices])
    postings["texts"][indices[run_starts]] = doc_freqs
    is_first_occurrence[indices[run_starts]] = True
    yield cells.pack_records(
        postings.compress(is_first_occurrence),
        cells.hash_to_bucket(hashes[is_first_occurrence], buckets),
        buckets,
    )

    # Records with ``texts == 0`` are document totals: ``shingle`` holds the doc id and ``count`` its shingle count.
    doc_totals = cells.make_records(
        _POSTING,
        shingle=doc_ids,
        home=doc_ids[0],
        row=np.arange(len(chunk)),
        count=shingle_counts,
    )
    passthrough = np.concatenate(
        [doc_totals, postings.take(np.delete(indices, run_starts))]
    )
    yield cells.pack_records(
        passthrough,
        cells.hash_to_bucket(mix64(doc_ids), buckets)[passthrough["row"]],
        buckets,
        settled=True,
    )


def _count_document_frequencies(bucket: pa.Table, homes: int) -> pa.Table:
    postings = cells.unpack(bucket, _POSTING)
    indices = _candidate_duplicate_indices(np.ascontiguousarray(postings["shingle"]))
    run_starts, run_lengths = find_runs(postings["shingle"][indices])
    postings["texts"][indices] = np.repeat(
        np.add.reduceat(postings["texts"][indices], run_starts), run_lengths
    )
    aggregated = postings.compress(postings["texts"] > 1)
    passthrough = cells.unpack(bucket, _POSTING, settled=True)
    output_batches = [
        cells.pack_records(aggregated, aggregated["home"], homes),
        cells.pack_records(passthrough, passthrough["home"], homes, settled=True),
    ]
    return pa.Table.from_batches(output_batches)


def _build_weighted_vectors(
    home: pa.Table, documents: int, min_share: float
) -> pa.Table:
    aggregated = cells.unpack(home, _POSTING)
    passthrough = cells.unpack(home, _POSTING, settled=True)
    doc_totals = passthrough[passthrough["texts"] == 0]
    passthrough = passthrough[passthrough["texts"] > 0]
    doc_totals = doc_totals[np.argsort(doc_totals["row"])]
    aggregated = aggregated.take(np.argsort(aggregated["shingle"]))
    passthrough["texts"] = aggregated["texts"][
        np.searchsorted(aggregated["shingle"], passthrough["shingle"])
    ]
    shared = np.concatenate([aggregated, passthrough])

    def idf(doc_freq: np.ndarray | int) -> np.ndarray:
        return 1 + np.log((1 + documents) / (1 + doc_freq))

    weights = shared["count"] * idf(shared["texts"])
    shared_count = np.bincount(shared["row"], shared["count"], len(doc_totals))
    private_count = doc_totals["count"].astype(np.float64) - shared_count
    meets_min_share = (shared_count > 0) & (
        shared_count >= min_share * doc_totals["count"]
    )

    entries = np.flatnonzero(meets_min_share[shared["row"]])
    shingles = shared["shingle"][entries].astype(np.int64)
    rows = shared["row"][entries]
    order = np.lexsort((shingles, rows))
    offsets = lengths_to_offsets(
        np.bincount(rows, minlength=len(doc_totals))[meets_min_share]
    )
    return pa.table(
        {
            "doc_id": doc_totals["shingle"][meets_min_share].astype(np.int64),
            "shingles": list_array(shingles[order], offsets),
            "weights": list_array(weights[entries[order]], offsets),
            "private": private_count[meets_min_share] * idf(1),
            "counts": list_array(
                shared["count"][entries[order]].astype(np.int32), offsets
            ),
            "private_count": private_count[meets_min_share],
        }
    )
