"""Near-duplicate document detection using weighted MinHash LSH over TF-IDF shingles.

Signatures come from improved consistent weighted sampling (Ioffe, 2010) and are split into bands. Two documents that
match on a band form a candidate pair, and are linked if their exact weighted Jaccard similarity meets the threshold.

Both steps use two weightings, TF-IDF and raw counts, and either can link a pair. TF-IDF alone would fragment large
clusters: the more near-duplicates a text has, the more IDF favours their edits over the shingles they share.

Clusters are the connected components of all such links, computed without materialising every pair in a bucket:

1. Collapse exact duplicates, and treat documents that share too few shingles with the rest of the corpus as
   singletons.
2. Compare each bucket member with the bucket's *hub*, its most representative member. This links nearly all of them.
3. If a bucket still spans several clusters, compare members outside the hub's cluster with all others, in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    HASH_MULTIPLIER,
    list_array,
    to_ragged_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from playtally.llm.corpus import Corpus, deduplicate_by_id, ensure_deterministic_scan
from playtally.llm.exact_dedup import find_exact_duplicates
from playtally.llm.linking import (
    LINK_SCHEMA,
    apply_by_tile,
    find_clusters,
    assign_tiles,
)
from playtally.llm.shingles import build_shingle_vectors
from playtally.llm.sieve import exclude_doc_ids
from playtally.llm.workspace import Workspace
from playtally.operators.joins import attach_aggregates, left_join
from playtally.sources.scratch import materialize

_ENTRIES_PER_BATCH = 256
# Column names for each weighting: (weights of the shared shingles, total weight of the unshared shingles).
_WEIGHTINGS = (("weights", "private"), ("counts", "private_count"))


@dataclass(frozen=True)
class MinHashOptions:
    """MinHash LSH settings.

    With the defaults, a pair exactly at the threshold becomes a candidate with probability 0.9999. Each weighting has
    ``bands`` bands. ``tile_shingles`` bounds the memory of one comparison task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    tile_shingles: int = 300_000


def find_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` for each document.

    Texts that differ only in whitespace count once in the document frequencies, so large numbers of exact duplicates
    do not lower the IDF of their shingles.

    Null and empty texts form one cluster. A text shorter than a shingle is a single shingle, and long texts are not
    truncated. Rows with a null id are dropped; for duplicate ids, the row with the greatest text is used. Empty input
    returns no rows. Other columns are ignored.
    """
    if not 0 < options.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts = deduplicate_by_id(ensure_deterministic_scan(texts))
    canonical_ids = materialize(
        find_exact_duplicates(texts).select("doc_id", F.col("keep_id").alias("node")),
        "copies",
    )

    with Workspace(docs.sparkSession) as workspace:
        if not (exact_duplicates := canonical_ids.filter("doc_id != node")).isEmpty():
            texts = workspace.table(
                exclude_doc_ids(texts, exact_duplicates), "distinct"
            )
        vectors = build_shingle_vectors(
            Corpus.measured(texts), options.shingle_words, options.threshold
        )
        clusters = _cluster_documents(
            workspace.table(vectors.withColumnRenamed("doc_id", "id"), "vectors"),
            options,
            workspace,
        )

    cluster_id = F.coalesce("root", "node")
    clustered = left_join(canonical_ids, clusters, ["node"], stored=True)
    return clustered.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (F.col("doc_id") == cluster_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` cluster, preserving all columns."""
    docs = deduplicate_by_id(ensure_deterministic_scan(docs))
    return exclude_doc_ids(
        docs,
        materialize(
            find_near_duplicates(docs, options).filter("NOT kept").select("doc_id"),
            "dropped",
        ),
    )


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature of a sparse vector.

    Two signatures match at a given position with probability equal to the weighted Jaccard similarity.

    For each position, a feature's hash yields ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``. Its weight is
    quantised to the level ``t = floor(ln(weight) / r + beta)``, and the sample is the feature and level with the
    smallest ``c / exp(r * (t - beta + 1))``.
    """
    features = features.astype(np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    positions = np.arange(n_samples)
    seeds = mix64(positions)[:, None]
    min_log_a = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(features), _ENTRIES_PER_BATCH):
        batch_slice = slice(start, start + _ENTRIES_PER_BATCH)
        bits = mix64(seeds ^ features[batch_slice])
        draws = *np.moveaxis(bits[..., None].view(np.uint16), -1, 0), (
            bits * HASH_MULTIPLIER >> 48
        ).astype(np.uint16)
        u1, u2, u3, u4, beta = ((draw + np.float32(0.5)) / 65_536 for draw in draws)
        r = -np.log(u1 * u2)
        level = np.floor(log_weights[batch_slice] / r + beta)
        log_a = np.log(-np.log(u3 * u4)) - r * (level - beta + 1)
        min_indices = log_a.argmin(axis=1)
        batch_signature = features[batch_slice][min_indices] + mix64(
            level[positions, min_indices].astype(np.int64)
        )
        signature = np.where(
            log_a[positions, min_indices] < min_log_a, batch_signature, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[positions, min_indices])
    return signature


def _band_keys(
    batch: pa.RecordBatch, shared_col: str, private_col: str, options: MinHashOptions
) -> np.ndarray:
    """Return one row of LSH band keys per document for the given weighting."""
    n_samples = options.bands * options.band_samples
    (shingles, offsets), (weights, _) = to_ragged_array(
        batch["shingles"]
    ), to_ragged_array(batch[shared_col])
    private_weights = batch[private_col].to_numpy()
    private_features = mix64(batch["id"].to_numpy()).astype(np.int64)
    signatures = np.empty((len(batch), n_samples), np.uint64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        # Shingles unique to this document can never match, so represent them as one feature with their total weight.
        features = np.append(shingles[start:end], private_features[row])
        values = np.append(weights[start:end], private_weights[row])
        signatures[row] = weighted_minhash(
            features[values > 0], values[values > 0], n_samples
        )
    return (
        mix64(signatures + mix64(np.arange(n_samples)))
        .reshape(-1, options.bands, options.band_samples)
        .sum(axis=2)
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], options: MinHashOptions
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.hstack(
            [_band_keys(batch, *weighting, options) for weighting in _WEIGHTINGS]
        )
        bands = list_array(
            keys.ravel().astype(np.int64), np.arange(len(batch) + 1) * keys.shape[1]
        )
        shingle_counts = np.diff(to_ragged_array(batch["shingles"])[1])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "load": shingle_counts,
                "private": batch["private"],
                "bands": bands,
            }
        )


def _cluster_documents(
    vectors: DataFrame, options: MinHashOptions, workspace: Workspace
) -> DataFrame:
    schema = "id bigint, load bigint, private double, bands array<bigint>"
    signatures = vectors.mapInArrow(
        partial(_compute_signatures, options=options), schema
    )
    signatures = workspace.table(signatures, "signatures")
    members = signatures.select(
        "id", "load", "private", F.explode(F.array_distinct("bands")).alias("band")
    )
    bucket_aggs = {"hub": F.min(F.struct("private", "id"))["id"], "size": F.count("*")}
    members = workspace.table(
        attach_aggregates(members, ["band"], bucket_aggs).filter("size > 1"), "members"
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        tiles = assign_tiles(
            workspace.table(candidates.distinct(), "candidates"), options.tile_shingles
        )
        tiles = tiles.join(signatures.select("id", "bands").hint("merge"), "id").join(
            vectors.hint("merge"), "id"
        )
        return workspace.table(
            apply_by_tile(
                tiles, partial(_link_tile, threshold=options.threshold), LINK_SCHEMA
            ),
            "links",
        )

    clusters = find_clusters(
        verify_candidates(
            members.selectExpr(
                "hub AS group", "id", "load", "id = hub AS probing", "id AS label"
            )
        )
    )

    # Buckets of size two are already resolved by the hub comparison.
    labelled = left_join(
        members.filter("size > 2"),
        clusters.withColumnRenamed("node", "id"),
        ["id"],
        stored=True,
    )
    labelled = workspace.table(
        labelled.withColumn("label", F.coalesce("root", "id")), "labelled"
    )
    bucket_aggs = {
        "group": F.max(F.expr("if(id = hub, label, NULL)")),
        "mixed": F.min("label") < F.max("label"),
    }
    unresolved = attach_aggregates(labelled, ["band"], bucket_aggs).filter("mixed")
    extra_links = verify_candidates(
        unresolved.selectExpr(
            "group", "id", "load", "label != group AS probing", "label"
        )
    )
    return (
        clusters
        if extra_links.isEmpty()
        else find_clusters(clusters.union(extra_links))
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return links between the labels of candidates that meet the threshold, skipping already connected pairs."""
    shingles, offsets = to_ragged_array(tile["shingles"])
    bands = to_ragged_array(tile["bands"])[0].reshape(len(tile), -1)
    lengths = np.diff(offsets)
    weightings = []
    for shared_col, private_col in _WEIGHTINGS:
        weights = to_ragged_array(tile[shared_col])[0]
        weightings.append(
            (
                weights,
                np.add.reduceat(weights, offsets[:-1]) + tile[private_col].to_numpy(),
            )
        )
    vocabulary, term_ids = np.unique(shingles, return_inverse=True)
    initial_labels = tile["label"].to_numpy()
    is_right = tile["right"].to_numpy()
    labels = initial_labels.copy()
    probe_weights = np.zeros(len(vocabulary))

    for row in np.flatnonzero(tile["left"].to_numpy()):
        candidates = np.flatnonzero(is_right & (labels != labels[row]))
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        candidate_entries = concat_ranges(offsets[candidates], lengths[candidates])
        probe_entries = slice(offsets[row], offsets[row + 1])
        candidate_terms = term_ids[candidate_entries]
        starts = lengths_to_offsets(lengths[candidates])[:-1]
        is_similar = np.zeros(len(candidates), bool)
        for weights, totals in weightings:
            probe_weights[term_ids[probe_entries]] = weights[probe_entries]
            intersection = np.add.reduceat(
                np.minimum(probe_weights[candidate_terms], weights[candidate_entries]),
                starts,
            )
            is_similar |= intersection >= threshold * (
                totals[row] + totals[candidates] - intersection
            )
        probe_weights[term_ids[probe_entries]] = 0
        labels_to_merge = labels[[row, *candidates[is_similar]]]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {
            "node": initial_labels[initial_labels != labels],
            "root": labels[initial_labels != labels],
        }
    )
