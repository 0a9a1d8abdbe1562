"""Document table readers, and null and duplicate handling shared by operators keyed by ``doc_id``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.sources.scratch import materialize

_ORDER_PRESERVING_NODES = ("Project", "Filter")
_SCAN_NODES = ("LogicalRelation", "LocalRelation")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in ``data_dir``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings in ``data_dir``: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the greatest ``content_col`` for each key.

    The check for duplicates reads only the key column.
    """
    df = df.filter(F.isnotnull(key_col))
    if df.groupBy(F.col(key_col).alias("key")).count().filter("count > 1").isEmpty():
        return df
    sort_key = F.struct(content_col, F.xxhash64(F.to_json(F.struct("*"))))
    keyed = df.select(
        F.col(key_col).alias("key"),
        F.struct("*").alias("row"),
        sort_key.alias("preference"),
    )
    return materialize(
        keyed.groupBy("key")
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*"),
        "unique",
    )


def ensure_deterministic_scan(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already a plain scan, so retried tasks read the same rows in the same order."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in _ORDER_PRESERVING_NODES and node.deterministic():
        node = node.child()
    return df if node.nodeName() in _SCAN_NODES else materialize(df, "input")


@dataclass(frozen=True)
class Corpus:
    """A deterministic scan of unique ``doc_id`` and non-null ``text``, with statistics for sizing shuffles."""

    texts: DataFrame
    documents: int
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus: replace null texts with empty strings, apply `deduplicate_by_id` and compute its byte size."""
        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
        )
        return cls.measured(deduplicate_by_id(ensure_deterministic_scan(texts)))

    @classmethod
    def measured(cls, texts: DataFrame) -> "Corpus":
        """Build a corpus from ``texts`` that already satisfy the class invariants."""
        num_docs, total_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        return cls(texts, num_docs, total_bytes or 0)

    def parts(self, partition_bytes: int) -> int:
        """Return the number of partitions of about ``partition_bytes`` needed for the texts (at least one)."""
        return self.size // partition_bytes + 1
