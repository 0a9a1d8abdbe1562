"""Predefined corpus queries, ``(spark, data_dir) -> DataFrame``. Each applies one operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import bpe
from playtally.llm.corpus import documents, load_embeddings
from playtally.llm.embedding_dedup import find_similar_vectors
from playtally.llm.exact_dedup import find_exact_duplicates
from playtally.llm.language_id import identify_languages, train_language_model
from playtally.llm.minhash_dedup import find_near_duplicates
from playtally.llm.mixing import cyclic_weights, mix_sources, count_sampled_words
from playtally.llm.substring_dedup import remove_repeated_passages
from playtally.llm.suffix_dedup import remove_repeated_bytes
from playtally.llm.token_store import TokenStore, write_token_store
from playtally.llm.tokenizing import tokenizer_file
from playtally.llm.words import single_spaced
from playtally.sources import storage
from playtally.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document in a mix of 150% of the corpus, with source weights cycling through 3, 1, 2."""
    docs = documents(spark, data_dir)
    sampled_counts = count_sampled_words(mix_sources(docs, cyclic_weights(docs)))
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_and_decode(
        documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occur earlier in the corpus, and return counts and a digest per document."""
    deduplicated = remove_repeated_passages(documents(spark, data_dir))
    normalised_text = F.trim(single_spaced(F.col("text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label links with cosine similarity of at least 0.93, and its connected component."""
    return find_similar_vectors(load_embeddings(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard threshold of 0.8 over five-word shingles, using TF-IDF or raw counts."""
    return find_near_duplicates(documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that are repeated in the corpus, and return counts and a digest per document."""
    deduplicated = remove_repeated_bytes(documents(spark, data_dir))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        digest,
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new binary token store and read it back by key, returning each document's offset, length and checksum."""
    docs = documents(spark, data_dir)
    store_path = storage.absolute(spark, new_scratch_path(spark, "tokens"))
    write_token_store(docs, store_path, tokenizer_file(BYTE_TOKENIZER), END_ID)
    return (
        TokenStore.open(store_path)
        .read(docs)
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and flag the one to keep in each group."""
    return find_exact_duplicates(documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )
