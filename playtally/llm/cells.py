"""Shuffle large numbers of small records by packing them into a few binary rows.

One Spark row per word is too expensive for a large corpus. Instead, each chunk of texts emits one *cell* per
bucket: a binary value holding all of the chunk's records for that bucket. Cells are stored as byte planes (bytes
grouped by their offset in the record), so that low-entropy bytes compress well in the shuffle.

A map task that already knows a record's result marks it *settled* and sends it to any bucket with spare capacity.
This prevents skew from hot keys. Map tasks must read input prepared by `ensure_deterministic_scan`.

The bucket count grows with the corpus while the chunk size is fixed, so cells would eventually hold one record each.
Above `_DIRECT_BUCKETS`, the shuffle therefore has two stages: records go to a region (a group of buckets) first, where
a *relay* task repacks them with records from other map tasks. Each stage's fan-out is then only sqrt(buckets).
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    binary_array,
    to_ragged_bytes,
    iter_chunks,
    mix64,
    release_memory,
    find_runs,
    split_ranges_by_size,
)
from playtally.sources.sizing import get_shuffle_partitions

CELL_SCHEMA = "bucket bigint, settled boolean, width int, cell binary"

_ADDRESS = np.dtype("<i8")
_DIRECT_BUCKETS = 65_536
_RELAY_BYTES = 16 << 20
# Spark tracks a block size for every map/reduce task pair, so above this limit buckets share tasks.
_MOST_TASKS = 32_768


def make_records(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``. The first field sets the length, and omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def records_to_table(records: np.ndarray) -> pa.Table:
    """Convert a structured array to an Arrow table with one column per field."""
    return pa.table(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket id using its upper 32 bits."""
    return ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))


def pack(
    records: np.ndarray, buckets: np.ndarray, settled: bool = False
) -> pa.RecordBatch:
    """Pack ``records`` into one cell per non-empty bucket. ``buckets`` holds each record's bucket id."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    width = records.dtype.itemsize
    run_starts, _ = find_runs(buckets)
    offsets = np.append(run_starts, len(records))
    planes = [
        binary_array(plane, offsets)
        for plane in records.take(order).view(np.uint8).reshape(-1, width).T
    ]
    cells = pc.binary_join_element_wise(
        *planes, pa.scalar(b"", pa.large_binary())
    ).cast(pa.binary())
    metadata = np.full(len(run_starts), settled), np.full(
        len(run_starts), width, np.int32
    )
    return pa.record_batch(
        [buckets[run_starts].astype(np.int64), *metadata, cells],
        ["bucket", "settled", "width", "cell"],
    )


def pack_records(
    records: np.ndarray, bucket_ids: np.ndarray, buckets: int, settled: bool = False
) -> pa.RecordBatch:
    """Pack ``records`` into cells for shuffling to ``bucket_ids``. ``buckets`` is the approximate bucket count.

    The cells must pass through `route_cells`, with the same bucket count, before they are unpacked.
    """
    if buckets <= _DIRECT_BUCKETS:
        return pack(records, bucket_ids, settled)
    dtype = _addressed_dtype(records.dtype.itemsize)
    addressed = make_records(
        dtype, bucket=bucket_ids, record=records.view(dtype["record"])
    )
    return pack(
        addressed, hash_to_bucket(mix64(bucket_ids), math.isqrt(buckets)), settled
    )


def route_cells(cells: DataFrame, buckets: int) -> DataFrame:
    """Convert the output of `pack_records` to single-bucket cells, running the relay stage if needed.

    A retried relay task may split its cells differently, but every bucket receives the same records.
    """
    if buckets <= _DIRECT_BUCKETS:
        return cells
    # A region's cells need not be co-located, so salt the key to spread each region over its share of partitions.
    num_partitions = _num_partitions(cells, buckets)
    salted = cells.withColumn(
        "lane", F.spark_partition_id() % (num_partitions // math.isqrt(buckets) + 1)
    )
    return (
        salted.repartition(num_partitions, "bucket", "lane")
        .sortWithinPartitions("bucket")
        .mapInArrow(_repack, CELL_SCHEMA)
    )


def unpack(cells: pa.Table, kind: np.dtype, settled: bool = False) -> np.ndarray:
    """Unpack records of dtype ``kind`` from the cells whose flag matches ``settled``."""
    data, offsets = to_ragged_bytes(
        cells["cell"].filter(pc.equal(cells["settled"], settled)).combine_chunks()
    )
    counts = np.diff(offsets) // kind.itemsize
    width = kind.itemsize
    planes = binary_array(
        data,
        np.append(offsets[:-1, None] + counts[:, None] * np.arange(width), len(data)),
    )
    records = np.empty((counts.sum(), width), np.uint8)
    for plane in range(width):
        records[:, plane], _ = to_ragged_bytes(
            planes.take(np.arange(plane, len(planes), width))
        )
    return records.view(kind).ravel()


def emit_and_route(
    texts: DataFrame, emit: Callable[..., Iterator[pa.RecordBatch]], buckets: int
) -> DataFrame:
    """Call ``emit(chunk, buckets=buckets)`` on each chunk of ``texts`` and route the resulting cells."""

    def emit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from emit(chunk, buckets=buckets)

    return route_cells(texts.mapInArrow(emit_partition, CELL_SCHEMA), buckets)


def apply_by_bucket(
    cells: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    buckets: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each bucket's cells. The bucket count must be high enough to keep each bucket small.

    If ``buckets`` is given, bucket ids from 0 up to ``buckets`` are partitioned round-robin, which is more even than hashing.
    """
    if buckets:
        num_partitions = _num_partitions(cells, buckets)
        cells = cells.withColumn("bucket", cells["bucket"].cast("int")).repartitionById(
            num_partitions, "bucket"
        )

    def apply_and_release_memory(table: pa.Table) -> pa.Table:
        result = func(table)
        release_memory()
        return result

    return cells.groupBy("bucket").applyInArrow(apply_and_release_memory, schema)


def _num_partitions(cells: DataFrame, buckets: int) -> int:
    return max(min(buckets, _MOST_TASKS), get_shuffle_partitions(cells.sparkSession))


def _addressed_dtype(width: int) -> np.dtype:
    return np.dtype([("bucket", _ADDRESS), ("record", f"V{width}")])


def _repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["cell"]).to_numpy(), _RELAY_BYTES
        ):
            cells = pa.Table.from_batches([batch[start:end]])
            for settled, width in set(
                zip(cells["settled"].to_pylist(), cells["width"].to_pylist())
            ):
                same_width = cells.filter(pc.equal(cells["width"], width))
                addressed = unpack(
                    same_width, _addressed_dtype(width - _ADDRESS.itemsize), settled
                )
                yield pack(addressed["record"], addressed["bucket"], settled)
        release_memory()
