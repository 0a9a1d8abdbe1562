"""A versioned Parquet table stored as an append-only sequence of immutable directories."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources import storage
from playtally.sources.partitioned import partitioned_writer

CombineFn = Callable[[DataFrame], DataFrame]

_FOLDER_NAME = re.compile(r"(\d{10})-(snapshot|changes)-[0-9a-f]+")


class _Version(NamedTuple):
    number: int
    is_snapshot: bool
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of numbered versions under ``root``, each a full snapshot or one batch's changes.

    Every write attempt creates a new directory, which becomes visible only once Spark has committed it. A job
    that fails midway therefore leaves the last version readable, and retrying a batch is idempotent.
    Concurrent writers are not supported.

    ``combine`` merges a snapshot and later changes into the table's rows, for example by keeping the
    latest row per key. It must give the same result whether it is applied once or incrementally.
    Without it, changes are simply appended. Snapshots are partitioned by ``partition_by``.
    ``compression`` is the Parquet codec for new versions and defaults to the session's.
    """

    spark: SparkSession
    root: str
    schema: StructType | str
    combine: CombineFn | None = None
    snapshot_every: int = 20
    partition_by: str | None = None
    compression: str | None = None

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current table, which is empty before the first write. ``predicate`` filters rows before merging."""
        versions = self._live_versions()
        change_paths = [version.path for version in versions if not version.is_snapshot]
        df = self._scan(change_paths)
        if len(change_paths) < len(versions):
            snapshot_df = self._scan([versions[-1].path]).select(*df.columns)
            df = snapshot_df.union(df) if change_paths else snapshot_df
        df = df if predicate is None else df.filter(predicate)
        return self.combine(df) if self.combine and change_paths else df

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with a new snapshot of ``df``, which may be derived from `read`."""
        latest_version = max(
            (version.number for version in self._live_versions()), default=-1
        )
        self._write(df, latest_version + 1, "snapshot")

    def add(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Append one batch's changes and read them back. Periodic compaction into a snapshot keeps reads cheap."""
        written_df = self._scan([self._write(changes_df, batch_id, "changes")])
        if (batch_id + 1) % self.snapshot_every == 0:
            self._write(self.read(), batch_id, "snapshot")
        return written_df

    def live_folders(self) -> list[str]:
        """Return the directories that `read` uses. Earlier versions may be expired once no reader needs them."""
        return [version.path for version in self._live_versions()]

    def _live_versions(self) -> list[_Version]:
        """Return one committed attempt per version, from the latest back to the most recent snapshot.

        A batch's snapshot sorts after its changes, so it is found first and supersedes them.
        """
        versions, upper_bound = [], float("inf")
        for name in reversed(storage.list_children(self.spark, self.root)):
            match = _FOLDER_NAME.fullmatch(name)
            path = f"{self.root}/{name}"
            if (
                match
                and int(match[1]) < upper_bound
                and storage.is_complete(self.spark, path)
            ):
                upper_bound = int(match[1])
                versions.append(_Version(upper_bound, match[2] == "snapshot", path))
                if versions[-1].is_snapshot:
                    break
        return versions

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, version: int, version_type: str) -> str:
        path = f"{self.root}/{version:010d}-{version_type}-{uuid.uuid4().hex[:12]}"
        is_partitioned = self.partition_by and version_type == "snapshot"
        writer = (
            partitioned_writer(df, self.partition_by) if is_partitioned else df.write
        )
        writer.options(**storage.SUCCESS_MARKER_OPTIONS).parquet(
            path, compression=self.compression
        )
        return path
