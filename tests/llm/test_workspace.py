"""Tests for intermediate tables, deterministic scans, task code serialization and prefiltered joins."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from playtally.llm import cells, sieve
from playtally.llm.corpus import ensure_deterministic_scan
from playtally.llm.workspace import Workspace
from playtally.sources import scratch
from tests.compare import assert_same_rows
from tests.llm.samples import create_dataframe


def test_workspace_uses_shared_directory_and_removes_only_its_own_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    (tmp_path / "someone_elses.parquet").write_text("keep me")
    with pytest.raises(InterruptedError), Workspace(spark) as workspace:
        assert workspace.table(spark.range(5), "numbers").count() == 5
        assert list(tmp_path.rglob("part-*"))
        raise InterruptedError
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "someone_elses.parquet"
    ]


def test_only_nondeterministic_input_is_materialized(spark):
    scan = (
        create_dataframe(spark, [(1, "a"), (2, "b")])
        .filter("doc_id > 0")
        .select("text")
    )
    assert ensure_deterministic_scan(scan) is scan
    for nondeterministic_df in (scan.repartition(2), scan.withColumn("lot", F.rand())):
        assert set(
            ensure_deterministic_scan(nondeterministic_df).inputFiles()
        ).isdisjoint(scan.inputFiles())


def test_task_code_unpickles_without_playtally_installed():
    script = "import pickle, sys; sys.modules['playtally'] = None; pickle.load(sys.stdin.buffer).pack"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(cells), check=True
    )


@pytest.mark.parametrize(
    "wanted", [0, 20_000, 40_000], ids=["empty", "crowded", "overfull"]
)
def test_prefilter_preserves_join_results(spark, monkeypatch, wanted):
    monkeypatch.setattr(sieve, "_PAGES", 1)
    docs = spark.range(-500, 500).select(F.col("id").cast("int").alias("doc_id"))
    notes = spark.range(wanted).selectExpr("id AS doc_id", "id * 2 AS note")
    expected = [(n, 2 * n if 0 <= n < wanted else None) for n in range(-500, 500)]
    assert_same_rows(sieve.join_on_doc_id(docs, notes), expected)
    assert_same_rows(
        sieve.exclude_doc_ids(docs, notes),
        [(n,) for n, note in expected if note is None],
    )
