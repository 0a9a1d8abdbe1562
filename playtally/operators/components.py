"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of steps is logarithmic in the path length.
"""

import sys
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import attach_aggregates, left_join
from playtally.sources.scratch import materialize

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINKS_PER_TASK = 1_000_000
_BATCH_BYTES = 64 << 20
# A contraction pass that leaves more than this fraction of the edges is not worth repeating.
_MAX_SHARE_LEFT = 0.9


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` in ``links`` with its ``root``, the smallest node in its component."""
    edges = links.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    for step in cycle((_large_star, _small_star)):
        edges = materialize(
            edges.filter(F.col("node") != F.col("root")).distinct(), "edges"
        )
        if _is_star_forest(edges):
            return edges
        edges = step(edges)


def contracted_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Compute `connected_components` for graphs whose long paths would otherwise need many shuffles of all edges.

    Each task first contracts its own range partition. Only edges between those local components go to the next pass.
    """
    edges = _materialize_edges(links, src_col, dst_col)
    return _contract(edges, edges.count())


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``count - 1``."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _materialize_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = links.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return materialize(edges.filter("node != root").distinct(), "edges")


def _contract(edges: DataFrame, count: int) -> DataFrame:
    partitioned = edges.repartitionByRange(count // _LINKS_PER_TASK + 1, "root", "node")
    local_roots = materialize(
        partitioned.mapInArrow(_merge_locally, edges.schema), "pieces"
    )
    nodes = local_roots.groupBy("node").agg(
        F.min("root").alias("root"), (F.min("root") < F.max("root")).alias("shared")
    )
    nodes = materialize(nodes, "nodes")
    boundary_nodes = nodes.filter("shared").select(
        "node", F.col("root").alias("lowest")
    )
    if boundary_nodes.isEmpty():
        return nodes.filter("node != root").drop("shared")

    cross_edges = _materialize_edges(
        local_roots.join(boundary_nodes, "node"), "root", "lowest"
    )
    remaining = cross_edges.count()
    should_recurse = remaining <= _MAX_SHARE_LEFT * count
    roots = (
        _contract(cross_edges, remaining)
        if should_recurse
        else connected_components(cross_edges, "node", "root")
    )
    joined = left_join(
        nodes.drop("shared"), roots.toDF("root", "top"), ["root"], stored=True
    )
    return materialize(
        joined.select("node", F.coalesce("top", "root").alias("root")).filter(
            "node != root"
        ),
        "roots",
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= _BATCH_BYTES:
            yield _to_star_edges(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node in ``edges`` to the smallest node in its local component."""
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("node", "root") for batch in edges]
    )
    nodes = endpoints.unique().sort()
    indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(find_component_roots(len(nodes), *indices))}
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    adjacency = _symmetrise_edges(edges)
    larger_neighbours = edges.select(
        F.col("root").alias("node"), F.col("node").alias("neighbour")
    )
    with_min = attach_aggregates(
        larger_neighbours, ["node"], {"lowest": F.min("neighbour")}, source=adjacency
    )
    return with_min.select(
        F.col("neighbour").alias("node"), F.least("node", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = attach_aggregates(edges, ["node"], {"lowest": F.min("root")})
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min.select(relinked_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
