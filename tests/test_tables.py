"""Tests for catalog tables, versioned tables and scratch paths."""

import os
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtally.operators.totals import sum_by
from playtally.sources import storage
from playtally.sources.catalog import SAVE_MODES, create_table, table_location
from playtally.sources.scratch import new_scratch_path, unique_name
from playtally.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.samples import create_dataframe


def with_failing_column(df, column):
    return df.withColumn(
        column,
        F.when(F.spark_partition_id() >= 0, F.raise_error("stop")).otherwise(
            F.col(column)
        ),
    )


@pytest.mark.parametrize("external", [True, False])
def test_existing_table_is_kept_unless_overwritten(spark, tmp_path, caplog, external):
    name = unique_name("numbers")
    location = str(tmp_path / "table") if external else None
    create_table(spark.range(3), name, location=location)
    create_table(spark.range(5), name, location=location)
    assert spark.table(name).count() == 3
    assert "is kept" in caplog.text
    create_table(spark.range(5), name, "overwrite", location)
    assert spark.table(name).count() == 5


@pytest.mark.parametrize(
    "spell",
    [str, os.path.relpath, lambda _: None],
    ids=["absolute", "relative", "warehouse"],
)
def test_dropped_table_is_reregistered_from_existing_files(spark, tmp_path, spell):
    name = unique_name("numbers")
    location = spell(tmp_path / "table")
    create_table(spark.range(3), name, location=location)
    spark.sql(f"DROP TABLE {name}")
    create_table(spark.range(5), name, location=location)
    assert spark.table(name).count() == 3


def test_new_table_is_created_under_database_location(spark, tmp_path):
    database = unique_name("shop")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/the shop'")
    for mode in SAVE_MODES:
        create_table(spark.range(3), f"{database}.Numbers", mode)
        assert (
            table_location(spark, f"{database}.numbers")
            == f"file:{tmp_path}/the shop/numbers"
        )
        assert (tmp_path / "the shop/numbers/_SUCCESS").exists()


def test_failed_table_creation_can_be_retried(spark, tmp_path):
    name = unique_name("numbers")
    location = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        create_table(with_failing_column(spark.range(3), "id"), name, location=location)
    create_table(spark.range(5), name, location=location)
    assert spark.table(name).count() == 5


@pytest.mark.parametrize("name", ["notes.txt", ".hidden"])
def test_unrelated_files_at_table_location_are_not_overwritten(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        create_table(spark.range(3), unique_name("numbers"), location=str(tmp_path))
    assert (tmp_path / name).exists()


def test_unsupported_save_mode_is_rejected(spark):
    with pytest.raises(ValueError, match="mode"):
        create_table(spark.range(3), "numbers", "append")


COUNT_SCHEMA = "key string, n bigint"


@pytest.fixture
def counts(spark, tmp_path):
    return VersionedTable(
        spark,
        str(tmp_path),
        COUNT_SCHEMA,
        lambda df: sum_by(df, ["key"], {"n": "n"}),
        3,
    )


def test_batch_writes_are_idempotent_and_snapshots_limit_directories_read(
    spark, counts
):
    assert counts.read().isEmpty()
    for batch_id in range(5):
        for _ in range(2):
            counts.add(create_dataframe(spark, [("a", 1)], COUNT_SCHEMA), batch_id)
            assert_same_rows(counts.read(), [("a", batch_id + 1)])
    assert len(counts.live_folders()) == 3


def test_uncommitted_version_is_not_visible_to_readers(spark, counts):
    counts.replace(create_dataframe(spark, [("a", 1)], COUNT_SCHEMA))
    with pytest.raises(PySparkException):
        counts.replace(with_failing_column(counts.read(), "n"))
    counts.replace(create_dataframe(spark, [("half-written", 1)], COUNT_SCHEMA))
    Path(counts.live_folders()[0], "_SUCCESS").unlink()
    assert_same_rows(counts.read(), [("a", 1)])
    counts.replace(counts.read().withColumn("n", F.col("n") + 1))
    assert_same_rows(counts.read(), [("a", 2)])


def make_session(master, checkpoint_dir):
    session = MagicMock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(cluster_session, "sorted").startswith(
        "hdfs:///shared/playtally-"
    )
    assert new_scratch_path(cluster_session, "sorted") != new_scratch_path(
        cluster_session, "sorted"
    )


def test_only_local_session_falls_back_to_temp_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session("yarn", None), "sorted")
    local_session = make_session("local[2]", None)
    new_scratch_path(local_session, "sorted")
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_overlapping_paths(spark):
    assert storage.overlap(spark, "/data/sales", "file:/data/sales/2010/")
    assert not storage.overlap(spark, "/data/sales", "/data/sales_export")
