"""Pipeline from raw documents to training tokens: language ID, exact and near deduplication, mixing and encoding.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including extra columns
with arbitrary names. Every stage reads texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import bpe
from playtally.llm.corpus import documents
from playtally.llm.exact_dedup import drop_exact_duplicates
from playtally.llm.language_id import filter_by_language, train_language_model
from playtally.llm.minhash_dedup import drop_near_duplicates
from playtally.llm.mixing import cyclic_weights, mix_sources, mixed_documents
from playtally.llm.queries import WORD_TOKENIZER
from playtally.llm.tokenizing import tokenizer_file
from playtally.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep documents with a language probability above 0.5.

    Texts that are null or contain no letters are dropped. Nulls in other columns and duplicate rows have no effect.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the first.

    Null text is treated as empty. Rows with a null id are dropped. For duplicate ids, the row with the maximum
    text value is kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates.

    Nulls and duplicate ids are handled as in `remove_exact_copies`.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match cyclic source weights of 3, 1, 2. Repeated documents keep their id.

    A null source sorts last. Documents with no words or a null id are dropped, and duplicate ids are counted once.
    """
    mixed = mixed_documents(mix_sources(docs, cyclic_weights(docs)))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *(f"`{name}`" for name in docs.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text.

    ``ids`` is little-endian 32-bit binary. Null text is treated as empty. Duplicate rows and null ids pass through.
    """
    encoded = bpe.encode_and_decode(docs, tokenizer_file(WORD_TOKENIZER))
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests, "ids")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
