"""Shared near-duplicate helpers: size-bounded tiles for pairwise comparison, and connected-component clustering."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.components import connected_components, find_component_roots
from playtally.operators.joins import left_join
from playtally.sources.scratch import materialize

LINK_SCHEMA = "node bigint, root bigint"

_LINKS_PER_BATCH = 1_000_000


def assign_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign ``members`` (``group``, ``id``, ``load``, ``probing``) to tiles with about ``tile_load`` load per side.

    Adds ``tile``, ``left`` and ``right``. Each pair of a probing member (left) and any member of its group (right)
    appears in exactly one tile. A group that fits in ``tile_load`` is one tile; a larger one is split into a grid.
    """

    def count_splits(load_expr: str) -> Column:
        return F.greatest(F.ceil(F.sum(F.expr(load_expr)) / tile_load), F.lit(1))

    grids = members.groupBy("group").agg(
        count_splits("if(probing, load, 0)").alias("lines"),
        count_splits("load").alias("columns"),
        F.count("*").alias("members"),
    )
    grids = materialize(grids.filter("columns > 1"), "grids")
    joined = left_join(
        members, grids, ["group"], rows_per_key="members", stored=True
    ).fillna(1, ["lines", "columns"])

    num_rows = F.col("lines")
    num_cols = F.col("columns")
    tile = F.col("tile")
    row_idx = F.pmod(F.xxhash64("id"), num_rows)
    col_idx = F.pmod(F.xxhash64("id"), num_cols)
    right_tiles = F.sequence(col_idx, num_rows * num_cols - 1, num_cols)
    left_tiles = F.sequence(row_idx * num_cols, (row_idx + 1) * num_cols - 1)
    tiles = F.when(F.col("probing"), F.array_union(right_tiles, left_tiles)).otherwise(
        right_tiles
    )
    is_left = F.col("probing") & (F.floor(tile / num_cols) == row_idx)
    joined = joined.withColumn("tile", F.explode(tiles))
    return joined.select(
        *members.columns,
        "tile",
        is_left.alias("left"),
        (tile % num_cols == col_idx).alias("right"),
    )


def apply_by_tile(
    tiles: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile and return the combined rows."""
    return tiles.groupBy("group", "tile").applyInArrow(
        lambda table: compare(table), schema
    )


def find_clusters(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest id in its connected component) for every linked non-root id.

    Each task first applies path compression to its own links, which avoids most of the distributed iterations.
    """
    return connected_components(
        links.select("node", "root").mapInArrow(_compress_paths, LINK_SCHEMA),
        "node",
        "root",
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def resolve_roots(link_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [
                column.to_numpy()
                for column in pa.Table.from_batches(link_batches).columns
            ]
        )
        ids, nodes = np.unique(endpoints, return_inverse=True)
        return pa.record_batch(
            {
                "node": ids,
                "root": ids[
                    find_component_roots(len(ids), *nodes.reshape(endpoints.shape))
                ],
            }
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_PER_BATCH:
            yield resolve_roots(buffer)
            buffer = []
    if buffer:
        yield resolve_roots(buffer)
