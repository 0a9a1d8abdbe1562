"""Near-duplicate embedding detection using learned binary codes and multi-index Hamming tables.

Identical vectors are deduplicated first, and each distinct vector is indexed under every key of its code. Within a
bucket, candidates are selected by the Hamming distance of their full codes and verified against the original vectors.
A pair is evaluated only in the first table where it collides. Tasks emit counts and spanning links instead of pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    list_array,
    to_ragged_array,
    parent_indices,
    concat_ranges,
    split_ranges_by_size,
)
from playtally.llm.corpus import deduplicate_by_id, ensure_deterministic_scan
from playtally.llm.linking import (
    apply_by_tile,
    find_clusters,
    find_component_roots,
    assign_tiles,
)
from playtally.llm.quantisation import Quantiser, fit_quantiser, normalise_rows
from playtally.llm.workspace import Workspace
from playtally.operators.joins import left_join
from playtally.sources.scratch import materialize

_KEY_BITS = (4, 30)
_BUCKET_VECTORS = 128
# Each hash table shuffles every vector once, so limit how many tables are searched per pass.
_TABLES_PER_PASS = 3
_SAMPLE_VALUES = 4 << 20
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class EmbeddingOptions:
    """Similarity search options. ``recall`` is the target recall for pairs exactly at ``threshold``.

    The quantiser is trained on at most ``sample_vectors`` vectors. ``tile_vectors`` bounds the memory of one
    comparison task and does not affect the result.
    """

    threshold: float = 0.93
    recall: float = 0.99
    sample_vectors: int = 10_000
    tile_vectors: int = 1_024


def find_similar_vectors(
    vectors: DataFrame, options: EmbeddingOptions = EmbeddingOptions()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity (float64) is at least the threshold.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (the smallest
    id in its connected component) and ``kept``. There are no false positives, but a few true links may be missed.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Vectors of different lengths are not compared. Identical vectors link to each other. Rows with a null id
    are dropped, and for duplicate ids the row with the greatest vector is used. Empty input returns no rows.
    Other columns are ignored.
    """
    if not 0 < options.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    df = ensure_deterministic_scan(
        vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    )
    df = deduplicate_by_id(df, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    df = df.withColumn("content", F.when(is_valid, F.xxhash64("label", "embedding")))
    dedup_keys = ["content", "label", "embedding"]

    with Workspace(vectors.sparkSession) as workspace:
        distinct = (
            df.filter(is_valid)
            .groupBy(*dedup_keys)
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        distinct = workspace.table(distinct, "distinct")
        links = _search_neighbours(distinct, options, workspace)
        link_counts = links.groupBy(F.col("node").alias("id")).agg(
            F.sum("links").alias("links")
        )
        clusters = find_clusters(links).withColumnRenamed("node", "id")
        assignments = distinct.join(link_counts, "id", "left").join(
            clusters, "id", "left"
        )
        joined = left_join(
            df,
            workspace.table(assignments, "verdicts"),
            dedup_keys,
            rows_per_key="copies",
            stored=True,
        )

        component_id = F.coalesce("root", "id", "vec_id")
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        is_kept = F.col("vec_id") == component_id
        columns = (
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )
        return materialize(joined.select("vec_id", *columns), "components")


def _search_neighbours(
    vectors: DataFrame, options: EmbeddingOptions, workspace: Workspace
) -> DataFrame:
    """Materialize one row per tile and linked vector (``node``), with its ``links`` count and ``root`` in that tile."""
    schema = "node bigint, root bigint, links bigint"
    block_sizes = vectors.groupBy("label", F.size("embedding").alias("length")).count()
    largest_block = block_sizes.orderBy(F.desc("count"), "length").first()
    if largest_block is None:
        return vectors.sparkSession.createDataFrame([], schema)

    sample_size = min(
        options.sample_vectors, _SAMPLE_VALUES // largest_block.length + 1
    )
    sample = (
        vectors.orderBy("content")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    # Scale the key width with the largest block, so that random collisions put only a few vectors in each bucket.
    key_bits = int(
        np.clip(
            math.ceil(math.log2(largest_block["count"] / _BUCKET_VECTORS)), *_KEY_BITS
        )
    )
    quantiser = fit_quantiser(
        _resize_embeddings(sample, largest_block.length),
        key_bits,
        options.threshold,
        options.recall,
    )

    encoded = vectors.select("id", "label", "copies", "embedding").withColumn(
        "keys", _make_key_function(quantiser)("embedding")
    )
    encoded = workspace.table(encoded, "coded")
    members = encoded.select(
        "*", F.posexplode("keys").alias("table", "key")
    ).withColumns(
        {
            "group": F.xxhash64("label", F.size("embedding"), "table", "key"),
            "load": F.lit(1),
            "probing": F.lit(True),
        }
    )
    compare = partial(_link_tile, radius=quantiser.radius, threshold=options.threshold)
    # Group by the full composite key so that a hash collision cannot merge different buckets.
    bucket_key = F.struct("label", F.size("embedding"), "table", "key")
    tiles = assign_tiles(members, options.tile_vectors).withColumn("group", bucket_key)
    pass_starts = range(0, quantiser.tables, _TABLES_PER_PASS)
    passes = (
        tiles.filter(F.col("table").between(start, start + _TABLES_PER_PASS - 1))
        for start in pass_starts
    )
    return reduce(
        DataFrame.union,
        (
            workspace.table(apply_by_tile(pass_tiles, compare, schema), "found")
            for pass_tiles in passes
        ),
    )


def _resize_embeddings(embeddings: pa.Array, length: int) -> np.ndarray:
    """Resize embeddings to unit vectors of ``length`` dimensions. Shorter ones are zero-padded; longer ones wrap around."""
    values, offsets = to_ragged_array(embeddings)
    lengths = np.diff(offsets)
    scaled = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths
    )
    resized = np.bincount(
        parent_indices(lengths) * length + concat_ranges(0, lengths) % length,
        scaled,
        len(lengths) * length,
    )
    return normalise_rows(resized.reshape(-1, length))


def _make_key_function(quantiser: Quantiser) -> Callable[[str], Column]:
    def iter_key_batches(embeddings: pa.Array) -> Iterator[pa.Array]:
        width = max(quantiser.projection.shape)
        for start, end in split_ranges_by_size(
            np.full(len(embeddings), width), _VALUES_PER_BATCH
        ):
            keys = quantiser.keys(
                _resize_embeddings(embeddings[start:end], len(quantiser.centre))
            )
            yield list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    @F.arrow_udf("array<int>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(iter_key_batches(embeddings)))

    return compute_keys


def _link_tile(tile: pa.Table, radius: int, threshold: float) -> pa.Table:
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    current_table = tile["table"][0].as_py()
    keys = to_ragged_array(tile["keys"])[0].reshape(len(tile), -1)
    left = np.flatnonzero(tile["left"].to_numpy())
    right = np.flatnonzero(tile["right"].to_numpy())

    is_candidate = left[:, None] != right
    hamming_distance = np.zeros((len(left), len(right)), np.uint16)
    for table_idx, table_keys in enumerate(
        keys.T.astype(np.min_scalar_type(keys.max()))
    ):
        differing_bits = np.bitwise_count(table_keys[left, None] ^ table_keys[right])
        hamming_distance += differing_bits
        if table_idx < current_table:
            is_candidate &= differing_bits > 0
    is_candidate &= hamming_distance <= radius

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left, right = left[row_mask], right[col_mask]
    vectors = normalise_rows(
        to_ragged_array(tile["embedding"])[0].astype(np.float64).reshape(len(tile), -1)
    )
    adjacency = is_candidate[np.ix_(row_mask, col_mask)] & (
        vectors[left] @ vectors[right].T >= threshold
    )

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] = adjacency @ copies[right]
    row_idx, col_idx = np.nonzero(adjacency)
    roots = ids[find_component_roots(len(tile), left[row_idx], right[col_idx])]
    return pa.table({"node": ids, "root": roots, "links": link_counts}).filter(
        (link_counts > 0) | (roots != ids)
    )
