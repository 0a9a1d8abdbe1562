"""Token ids stored as raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a directory containing:

* ``tokens-N.bin``: raw little-endian token ids, 16 bits wide if the vocabulary fits. Documents are sorted by
  ascending id across all shards.
* ``index-N.bin``: the pilots for one index partition, followed by one `_SLOT` per key.
* ``manifest.json``: the token dtype and the shard and partition sizes. Written last to mark the store complete.

Fetching a document takes three range reads regardless of store size: a pilot, a slot and the token ids. The
directory must be on a file system that PyArrow can access from every executor.
"""

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally.llm.arrays import (
    iter_chunks,
    mix64,
    lengths_to_offsets,
    find_runs,
    split_ranges_by_size,
)
from playtally.llm.corpus import Corpus
from playtally.llm.perfect_hash import (
    PILOT,
    bucket_count,
    bucket_of,
    find_pilots,
    slot_of,
)
from playtally.llm.tokenizing import (
    ENCODE_BYTES,
    LibraryEncoder,
    WorkerLocal,
    pack_ids,
    sanitised_text,
)
from playtally.llm.workspace import Workspace
from playtally.sources.sizing import get_shuffle_partitions

# The fingerprint is a bijective hash of the key, so looking up a missing key never gives a false positive.
_SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens int"
_MANIFEST = "manifest.json"
_SPARK_HASH_SEED = 42
_TOKENS_PER_BATCH = 2 << 20
_MIN_SHARD_BYTES = 1 << 20
# Maps Spark URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store.

    ``shard_tokens`` holds the token count per shard, and ``part_keys`` the key count per index partition.
    """

    folder: str
    id_type: str
    end_id: int | None
    shard_tokens: list[int]
    part_keys: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store that `write_token_store` wrote to ``folder``."""
        with _open_input(folder, _MANIFEST) as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids without using Spark, or None if it is not in the store."""
        key = np.array([doc_id], "<i8")
        part = (xxhash.xxh64_intdigest(key.tobytes(), _SPARK_HASH_SEED) >> 1) % len(
            self.part_keys
        )
        n_keys = self.part_keys[part]
        fingerprint = mix64(key)
        if not n_keys:
            return None
        with _open_input(self.folder, _index_name(part)) as file:
            pilot = _read_array(file, PILOT, bucket_of(fingerprint, n_keys)[0], 1)
            (slot,) = _read_array(
                file,
                _SLOT,
                slot_of(fingerprint, pilot, n_keys)[0],
                1,
                _slots_offset(n_keys),
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with _open_input(self.folder, _shard_name(slot["shard"])) as file:
            return _read_array(
                file, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def read(self, keys: DataFrame) -> DataFrame:
        """Fetch the tokens for each distinct ``doc_id`` in ``keys`` using the index. Null and missing ids are skipped.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and the ``ids`` as
        little-endian 32-bit binary.
        """
        keys = keys.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        keys_with_part = keys.withColumn(
            "part", _index_partition_id(len(self.part_keys))
        )
        locations = keys_with_part.groupBy("part").applyInArrow(
            lambda table: self._locate(table), _LOCATION_SCHEMA
        )
        locations = locations.repartition(
            len(self.shard_tokens),
            "shard",
            F.floor(F.col("offset") / _TOKENS_PER_BATCH),
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return locations.sortWithinPartitions("shard", "offset").mapInArrow(
            lambda batches: self._fetch(batches), schema
        )

    def _locate(self, lookup_keys: pa.Table) -> pa.Table:
        part = lookup_keys["part"][0].as_py()
        doc_ids = lookup_keys["doc_id"].to_numpy()
        n_keys = self.part_keys[part]
        fingerprints = mix64(doc_ids)
        if not n_keys:
            return _locations_table(doc_ids[:0], np.empty(0, _SLOT))
        with _open_input(self.folder, _index_name(part)) as file:
            pilots = _read_array(file, PILOT, 0, bucket_count(n_keys))
            slots = _read_array(file, _SLOT, 0, n_keys, _slots_offset(n_keys))
        candidates = slots[
            slot_of(fingerprints, pilots[bucket_of(fingerprints, n_keys)], n_keys)
        ]
        is_match = candidates["fingerprint"] == fingerprints
        return _locations_table(doc_ids[is_match], candidates[is_match])

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_starts = lengths_to_offsets(np.array(self.shard_tokens))
        for batch in batches:
            for start, end in split_ranges_by_size(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
            ):
                doc_ids, shards, offsets, lengths = (
                    column.to_numpy()[start:end] for column in batch.columns
                )
                output_offsets = lengths_to_offsets(lengths)
                token_arrays = []
                # Fetch documents that are contiguous within a shard in a single read.
                for run_start, count in zip(
                    *find_runs(shards, offsets - output_offsets[:-1])
                ):
                    with _open_input(
                        self.folder, _shard_name(shards[run_start])
                    ) as file:
                        n_tokens = (
                            output_offsets[run_start + count]
                            - output_offsets[run_start]
                        )
                        token_arrays.append(
                            _read_array(
                                file,
                                np.dtype(self.id_type),
                                offsets[run_start],
                                n_tokens,
                            )
                        )
                ids = pack_ids(np.concatenate(token_arrays), output_offsets)
                columns = [
                    doc_ids,
                    shard_starts[shards] + offsets,
                    np.diff(output_offsets),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    shard_text_bytes: int = 256 << 20,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Encode each text with the ``tokenizers`` library, append ``end_id`` if given, and store the token ids.

    ``folder`` must be new or empty. Files are renamed into place only once fully written, and task retries write
    identical bytes, so the write tolerates executor loss.

    A null or empty text is stored as just the end id, and long texts are stored in full. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the greatest text. Empty input produces an empty store.
    Other columns are ignored.
    """
    fs, path = _resolve_filesystem(folder)
    if fs.get_file_info(FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    fs.create_dir(path)
    max_token_id = max(
        *Tokenizer.from_file(tokenizer_path).get_vocab().values(), end_id or 0
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    spark, corpus = docs.sparkSession, Corpus.of(docs)
    n_shards = max(
        corpus.parts(shard_text_bytes),
        min(corpus.parts(_MIN_SHARD_BYTES), get_shuffle_partitions(spark)),
    )
    n_parts = corpus.documents // keys_per_part + 1
    encoder = WorkerLocal(spark, tokenizer_path, LibraryEncoder)
    sorted_docs = corpus.texts.repartitionByRange(
        n_shards, "doc_id"
    ).sortWithinPartitions("doc_id")
    write_results = sorted_docs.select("doc_id", sanitised_text()).mapInArrow(
        lambda batches: _write_shard(batches, folder, encoder, id_type, end_id),
        _LOCATION_SCHEMA,
    )
    with Workspace(spark) as workspace:
        locations = workspace.table(write_results, "places")
        token_counts = dict(locations.groupBy("shard").agg(F.sum("n_tokens")).collect())
        by_part = locations.withColumn("part", _index_partition_id(n_parts)).groupBy(
            "part"
        )
        index_stats = by_part.applyInArrow(
            lambda table: _write_index(table, folder), "part bigint, keys bigint"
        )
        key_counts = dict(index_stats.collect())

    shard_tokens = [
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=0) + 1)
    ]
    store = TokenStore(
        folder,
        id_type,
        end_id,
        shard_tokens,
        [key_counts.get(part, 0) for part in range(n_parts)],
    )
    with _open_atomic_output(folder, _MANIFEST) as file:
        file.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: WorkerLocal,
    id_type: str,
    end_id: int | None,
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches, ENCODE_BYTES)
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    if (first_chunk := next(chunks, None)) is None:
        return
    with _open_atomic_output(folder, _shard_name(shard)) as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.get().encode(chunk["text"])
            ids = ids.astype(id_type)
            if end_id is not None:
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
            file.write(ids.tobytes())
            slots = np.zeros(len(chunk), _SLOT)
            slots["shard"], slots["offset"], slots["n_tokens"] = (
                shard,
                tokens_written + offsets[:-1],
                np.diff(offsets),
            )
            yield from _locations_table(chunk["doc_id"].to_numpy(), slots).to_batches()
            tokens_written += len(ids)


def _write_index(locations: pa.Table, folder: str) -> pa.Table:
    part = locations["part"][0].as_py()
    n_keys = len(locations)
    fingerprints = mix64(locations["doc_id"].to_numpy())
    pilots = find_pilots(fingerprints)
    slot_idx = slot_of(fingerprints, pilots[bucket_of(fingerprints, n_keys)], n_keys)
    slots = np.empty(n_keys, _SLOT)
    slots["fingerprint"][slot_idx] = fingerprints
    for name in ("shard", "offset", "n_tokens"):
        slots[name][slot_idx] = locations[name].to_numpy()
    with _open_atomic_output(folder, _index_name(part)) as file:
        file.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [part], "keys": [n_keys]})


def _locations_table(doc_ids: np.ndarray, slots: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "doc_id": doc_ids,
            **{name: slots[name] for name in ("shard", "offset", "n_tokens")},
        }
    )


def _index_partition_id(n_parts: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % n_parts


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:07d}.bin"


def _index_name(part: int) -> str:
    return f"index-{part:07d}.bin"


def _slots_offset(keys: int) -> int:
    return bucket_count(keys) * PILOT.itemsize


def _read_array(
    file: pa.NativeFile, kind: np.dtype, item_offset: int, count: int, start: int = 0
) -> np.ndarray:
    data = file.read_at(
        int(count) * kind.itemsize, start + int(item_offset) * kind.itemsize
    )
    return np.frombuffer(data, kind, int(count))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    uri = urlparse(folder)
    if uri.scheme in ("", "file"):
        return LocalFileSystem(), os.path.abspath(uri.path if uri.scheme else folder)
    scheme, _, location = folder.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")


def _open_input(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")
