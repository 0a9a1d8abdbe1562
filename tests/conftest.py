"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from playtally.plans.cleaning import apply_types
from playtally.schema import LANDED_SCHEMA
from playtally.session import get_session
from playtally.sources.csv_files import read_csv
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    return get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override the session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Force large-table code paths by disabling automatic broadcast joins and AQE partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_dirty_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sheet_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory containing the hand-written sales CSV."""
    csv_dir = tmp_path_factory.mktemp("sheet")
    (csv_dir / "sales.csv").write_text(samples.SALES_CSV)
    return str(csv_dir)


@pytest.fixture(scope="session")
def sheet(spark: SparkSession, sheet_dir: str) -> DataFrame:
    """Return the hand-written sales CSV as a typed DataFrame."""
    return apply_types(read_csv(spark, sheet_dir, LANDED_SCHEMA))
