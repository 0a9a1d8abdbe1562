"""Tests for routing packed records through a relay shuffle when the bucket count is very large."""

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import cells, queries, shingles, substring_dedup, suffix_dedup
from playtally.llm.arrays import mix64
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import create_dataframe

INPUT_DTYPE = np.dtype([("value", "<i8"), ("address", "<i8")])
OUTPUT_DTYPE = np.dtype([("value", "<i2"), ("address", "<i8"), ("mark", "?")])


def lower_relay_threshold(monkeypatch):
    monkeypatch.setattr(cells, "_DIRECT_BUCKETS", 0)
    monkeypatch.setattr(cells, "_MOST_TASKS", 3)
    monkeypatch.setattr(cells, "_RELAY_BYTES", 20_000)


def test_relay_routes_each_record_exactly_once_and_buckets_share_partitions(
    spark, monkeypatch
):
    def emit_records(chunk, num_buckets):
        values = chunk["doc_id"].to_numpy()
        for dtype, settled in ((INPUT_DTYPE, False), (OUTPUT_DTYPE, True)):
            records = cells.make_records(
                dtype, value=values, address=values % num_buckets
            )
            yield cells.pack_records(records, records["address"], num_buckets, settled)
            yield cells.pack_records(
                records[:0], records["address"][:0], num_buckets, settled
            )

    def collect_bucket_values(bucket):
        input_records = cells.unpack(bucket, INPUT_DTYPE)
        output_records = cells.unpack(bucket, OUTPUT_DTYPE, settled=True)
        values = {
            "sent": sorted(input_records["value"]),
            "settled": sorted(output_records["value"]),
        }
        return pa.Table.from_pylist([{"bucket": bucket["bucket"][0].as_py(), **values}])

    lower_relay_threshold(monkeypatch)
    routed_df = cells.emit_and_route(
        create_dataframe(spark, [(doc_id, "") for doc_id in range(9_000)]),
        emit_records,
        50,
    )
    result_df = cells.apply_by_bucket(
        routed_df,
        collect_bucket_values,
        "bucket bigint, sent array<bigint>, settled array<smallint>",
        50,
    )
    expected = [list(range(bucket, 9_000, 50)) for bucket in range(50)]
    assert sorted(map(tuple, result_df.collect())) == list(
        zip(range(50), expected, expected)
    )
    assert result_df.rdd.getNumPartitions() <= 8


def test_cell_count_stays_bounded_with_millions_of_buckets():
    records = cells.make_records(INPUT_DTYPE, value=np.arange(700_000))
    num_buckets = 25_000_000
    assert (
        len(
            cells.pack_records(
                records,
                cells.hash_to_bucket(mix64(records["value"]), num_buckets),
                num_buckets,
            )
        )
        == 5_000
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.repeated_bytes, queries.near_copies]
)
def test_relay_does_not_change_query_results(spark, data_dir, monkeypatch, query):
    expected = collect_tuples(query(spark, data_dir))
    lower_relay_threshold(monkeypatch)
    monkeypatch.setattr(shingles, "_BUCKET_TEXT_BYTES", 10_000)
    monkeypatch.setattr(substring_dedup, "_BUCKET_TEXT_BYTES", 10_000)
    monkeypatch.setattr(suffix_dedup, "_BUCKET_SEGMENTS", 150)
    assert_same_rows(query(spark, data_dir), expected)
