"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A ledger is a directory with one subdirectory per batch attempt. Each attempt writes the batch's ``entries``
(upserts and deletes), followed by the updated ``totals``. A batch is committed once its totals are fully written,
so partial attempts are never visible. A ledger supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.arrays import iter_chunks
from playtally.llm.sieve import split_by_bitmap
from playtally.llm.tokenizing import (
    ENCODE_BYTES,
    LibraryEncoder,
    WorkerLocal,
    sanitised_text,
)
from playtally.llm.words import count_words
from playtally.sources import storage

WORDS = "words"

_KEY = ["doc_id", "tokenizer"]
_GROUP = ["source", "lang", "tokenizer"]
_ENTRY_SCHEMA = "doc_id bigint, tokenizer string, batch bigint, deleted boolean, n_tokens bigint, source string, lang string"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
_ATTEMPT_NAME = re.compile(r"(\d{19})-(\d+)-[0-9a-f]+")


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, version: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``tokenizer`` for each row, including duplicates.

    Counts words if no tokenizer is given. ``tokenizer`` is set to ``version``, which defaults to the file stem or
    `WORDS`. Null or empty text counts as 0, and long texts are counted in full. Nulls in ``doc_id``, ``source`` and
    ``lang`` pass through. Other columns are ignored.
    """
    metadata_cols = [
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
    ]
    if tokenizer_path is None:
        counts = docs.select(
            *metadata_cols, count_words(F.col("text")).alias("n_tokens")
        )
        return counts.withColumn("tokenizer", F.lit(version or WORDS))
    encoder = WorkerLocal(docs.sparkSession, tokenizer_path, LibraryEncoder)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENCODE_BYTES):
            _, offsets = encoder.get().encode(chunk["text"])
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    schema = "doc_id bigint, source string, lang string, n_tokens bigint"
    counts = docs.select(*metadata_cols, sanitised_text()).mapInArrow(
        count_partition_tokens, schema
    )
    return counts.withColumn("tokenizer", F.lit(version or Path(tokenizer_path).stem))


class _Commit(NamedTuple):
    batch: int
    since_snapshot: int
    folder: str


@dataclass(frozen=True)
class TokenLedger:
    """Additive token totals, updated from each batch's deltas without a full recomputation.

    Every ``snapshot_every`` commits, the entries are compacted into a snapshot, so looking up a document's previous
    count reads at most that many directories. Entries are sorted by id so that Parquet predicate pushdown can skip
    those outside a batch's id range.
    """

    spark: SparkSession
    root: str
    snapshot_every: int = 20

    def commit(
        self,
        batch: int,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently and return whether anything was written.

        ``counts`` has the output schema of `count_tokens`. Each row is upserted by ``doc_id`` and ``tokenizer``,
        including its source and language. ``deletes`` has ``doc_id`` and ``tokenizer``; unknown keys are ignored.
        Batch numbers must increase, and a lower one that was never committed is rejected.

        Within a batch, rows are deduplicated, deletes take precedence over upserts, and conflicting counts resolve
        to the maximum. Rows with a null ``doc_id`` or ``tokenizer`` are dropped, and a null count is treated as 0.
        A null source or language forms its own group. An empty batch is committed and leaves the totals unchanged.
        Other columns are ignored.
        """
        if batch < 0:
            raise ValueError("batch numbers start at 0")
        latest_commit = next(self._commits(), None)
        if latest_commit and batch <= latest_commit.batch:
            if all(commit.batch != batch for commit in self._commits()):
                raise ValueError(
                    f"batch {batch} comes after batch {latest_commit.batch} was committed"
                )
            return False

        since_snapshot = (
            latest_commit.since_snapshot + 1 if latest_commit else 1
        ) % self.snapshot_every
        folder = f"{self.root}/{batch:019d}-{since_snapshot}-{uuid.uuid4().hex[:12]}"
        existing_entries = self._entries()
        self._stated(batch, counts, deletes).sortWithinPartitions(
            "doc_id"
        ).write.parquet(f"{folder}/entries")
        new_entries = self._scan(_ENTRY_SCHEMA, f"{folder}/entries")

        in_range = F.col("doc_id").between(
            *map(F.lit, new_entries.agg(F.min("doc_id"), F.max("doc_id")).first())
        )
        candidates, _ = split_by_bitmap(
            existing_entries.filter(in_range), new_entries, "doc_id"
        )
        replaced_entries = _get_latest_entries(
            candidates.join(new_entries, _KEY, "left_semi")
        )
        deltas = _signed_deltas(new_entries, 1).union(
            _signed_deltas(replaced_entries, -1)
        )
        sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
        totals = (
            self.totals()
            .union(deltas)
            .groupBy(*_GROUP)
            .agg(*sums)
            .filter("n_documents > 0")
        )
        if not since_snapshot:
            _get_latest_entries(existing_entries.union(new_entries)).filter(
                "NOT deleted"
            ).orderBy("doc_id").write.parquet(f"{folder}/snapshot")
        totals.write.options(**storage.SUCCESS_MARKER_OPTIONS).parquet(
            f"{folder}/totals"
        )
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per ``source``, ``lang`` and ``tokenizer``.

        Reads the latest commit, or the latest at or before batch ``as_of`` if given.
        """
        commit = next(
            (
                commit
                for commit in self._commits()
                if as_of is None or commit.batch <= as_of
            ),
            None,
        )
        return (
            self._scan(_TOTALS_SCHEMA, f"{commit.folder}/totals")
            if commit
            else self._scan(_TOTALS_SCHEMA)
        )

    def _stated(
        self, batch: int, counts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        entries = self._scan(_ENTRY_SCHEMA)
        if counts is not None:
            entries = entries.unionByName(
                counts.select(*_KEY, "n_tokens", "source", "lang"),
                allowMissingColumns=True,
            )
        if deletes is not None:
            entries = entries.unionByName(
                deletes.select(*_KEY, F.lit(True).alias("deleted")),
                allowMissingColumns=True,
            )
        return _get_latest_entries(
            entries.dropna(subset=_KEY).fillna(
                {"batch": batch, "deleted": False, "n_tokens": 0}
            )
        )

    def _commits(self) -> Iterator[_Commit]:
        """Yield the committed batches, newest first."""
        for name in reversed(storage.list_children(self.spark, self.root)):
            match = _ATTEMPT_NAME.fullmatch(name)
            folder = f"{self.root}/{name}"
            if match and storage.is_complete(self.spark, f"{folder}/totals"):
                yield _Commit(int(match[1]), int(match[2]), folder)

    def _entries(self) -> DataFrame:
        paths = []
        for commit in self._commits():
            paths.append(
                f"{commit.folder}/{'entries' if commit.since_snapshot else 'snapshot'}"
            )
            if not commit.since_snapshot:
                break
        return self._scan(_ENTRY_SCHEMA, *paths)

    def _scan(self, schema: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest_entry = F.max(F.struct("batch", "deleted", "n_tokens", "source", "lang"))
    return (
        entries.groupBy(*_KEY).agg(latest_entry.alias("entry")).select(*_KEY, "entry.*")
    )


def _signed_deltas(entries: DataFrame, sign: int) -> DataFrame:
    active_entries = entries.filter("NOT deleted")
    return active_entries.select(
        *_GROUP,
        F.lit(sign).alias("n_documents"),
        (F.col("n_tokens") * sign).alias("n_tokens"),
    )
