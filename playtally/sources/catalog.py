"""Parquet tables in the session's catalog."""

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.sources import storage
from playtally.sources.partitioned import partitioned_writer

SAVE_MODES = ("ignore", "overwrite")

_log = logging.getLogger(__name__)


def create_table(
    df: DataFrame,
    name: str,
    mode: str = "ignore",
    location: str | None = None,
    partition_by: str | None = None,
) -> None:
    """Save ``df`` as the external Parquet table ``name``. An existing table is kept or overwritten per ``mode``.

    ``location`` defaults to `table_location`. Without a persistent metastore, table metadata is lost between
    sessions, so a completed write at that location is treated as an existing table and re-registered.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
    spark = df.sparkSession
    # Unlike readers and writers, the catalog resolves relative paths against the warehouse directory.
    location = storage.absolute(spark, location or table_location(spark, name))
    if mode == "ignore":
        if not spark.catalog.tableExists(name) and storage.is_complete(spark, location):
            spark.catalog.createTable(name, path=location, source="parquet")
            if partition_by:
                spark.catalog.recoverPartitions(name)
        if spark.catalog.tableExists(name):
            _log.warning(
                "Table %s exists and is kept; the new rows are not loaded.", name
            )
            return
        if storage.list_children(spark, location, skip=("_temporary",)):
            raise FileExistsError(
                f"{location} holds files but no finished table; use mode 'overwrite'"
            )
    writer = partitioned_writer(df, partition_by) if partition_by else df.write
    writer = writer.options(
        **storage.SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    )
    writer.saveAsTable(name, format="parquet", mode=mode, path=location)


def replace_table(
    df: DataFrame,
    name: str,
    base_dir: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite table ``name`` with ``df`` at the path from `resolve_table_location`, then read it back."""
    spark = df.sparkSession
    create_table(
        df,
        name,
        "overwrite",
        resolve_table_location(spark, base_dir, name),
        partition_by,
    )
    return spark.table(name).select(*df.columns)


def resolve_table_location(spark: SparkSession, base_dir: str | None, name: str) -> str:
    """Return the table's path under ``base_dir`` if given, otherwise its `table_location`."""
    return f"{base_dir}/{name}" if base_dir else table_location(spark, name)


def table_location(spark: SparkSession, name: str) -> str:
    """Return an existing table's location, or a new table's default path under its database directory."""
    if spark.catalog.tableExists(name):
        description = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
        )
        return description.filter(F.col("col_name") == "Location").first()["data_type"]
    database, _, table = name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(database_uri)}/{table.strip('`').lower()}"
