"""Exact deduplication by a 128-bit content hash, verified byte by byte.

Only hashes are shuffled for the whole corpus. Texts are shuffled only if their hash occurs more than once, and
map-side aggregation emits each text once per task, so a reducer gets one row per task for a group of any size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.corpus import deduplicate_by_id, ensure_deterministic_scan
from playtally.llm.sieve import split_by_bitmap, exclude_doc_ids
from playtally.llm.words import single_spaced
from playtally.llm.workspace import Workspace
from playtally.operators.joins import attach_aggregates, left_join
from playtally.sources.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = single_spaced,
    hash_bits: int = 128,
) -> DataFrame:
    """Group the documents whose texts are identical after ``normalise``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``digest``, the hex SHA-256 of the normalised text. The first ``hash_bits`` bits of the digest are the content
    hash. Hash collisions do not merge different texts.

    Null texts are treated as empty, and all empty texts form one group. Duplicate rows each count towards
    ``group_size`` and get the same result. Rows with a null id also count, but are never ``kept``. Empty input
    returns no rows, and other columns are ignored.
    """
    texts = ensure_deterministic_scan(docs.select("doc_id", "text"))
    texts = texts.select(
        "doc_id",
        normalise(F.coalesce("text", F.lit(""))).cast("binary").alias("content"),
    )
    texts = texts.withColumn("digest", F.sha2("content", 256))
    content_hash = F.substring("digest", 1, hash_bits // 4)
    aggregates = {"keep_id": F.min("doc_id"), "group_size": F.count("*")}

    with Workspace(docs.sparkSession) as workspace:
        hashed = materialize(texts.select("doc_id", "digest"), "digests").withColumn(
            "hash", content_hash
        )
        duplicate_hashes = workspace.table(
            hashed.groupBy("hash").count().filter("count > 1").select("hash"), "shared"
        )
        candidates, _ = split_by_bitmap(
            texts.withColumn("hash", content_hash), duplicate_hashes, "hash"
        )
        content_groups = candidates.groupBy("hash", "content").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        hash_groups = content_groups.groupBy("hash").agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.count("*").alias("texts"),
        )
        hash_groups = materialize(hash_groups, "copies")

    joined = left_join(
        hashed, hash_groups, ["hash"], rows_per_key="group_size", stored=True
    )
    collisions = hash_groups.filter("texts > 1").select("hash")
    if not collisions.isEmpty():
        colliding_texts = texts.withColumn("hash", content_hash).join(
            collisions, "hash", "left_semi"
        )
        resolved = attach_aggregates(colliding_texts, ["hash", "content"], aggregates)
        joined = joined.filter("texts IS NULL OR texts = 1").unionByName(
            resolved, allowMissingColumns=True
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id") == keep_id, F.lit(False)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = single_spaced
) -> DataFrame:
    """Keep the document with the smallest id in each `find_exact_duplicates` group, with all columns unchanged.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest text is used.
    """
    docs = deduplicate_by_id(ensure_deterministic_scan(docs))
    duplicate_ids = (
        find_exact_duplicates(docs, normalise).filter(~F.col("kept")).select("doc_id")
    )
    return exclude_doc_ids(docs, materialize(duplicate_ids, "dropped"))
