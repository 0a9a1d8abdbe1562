"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.sources.scratch import materialize

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """all anchor at bit bits block bucket content copies count digest epoch group hash id ids keep_id kept
    key keys lang_pred n_links n_tokens node page root row score shard size spans start taken texts tokenizer weight
    words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "It's 1,024 O'Clock; we'LL  see\n\n  you\t'd  ",
    "a <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul STRASSE ẞ ǅ é ́x Å ﬁn",
    "no break   wide　 　x  y \u0085z \x1cfile ​zero ᠎ ﻿",
    "日本語のテキスト 한국어 😀👩‍👩‍👧 ٣٤ ½ Ⅷ \U0001e4d0 \U0010ffff",
    "nul\x00byte \x00 \x7f",
    "ab" * 400 + " " + "!" * 300 + " " * 200 + "z" * 65,
]


def generate_words(
    seed: object, num_words: int, vocab_size: int = 100_000
) -> list[str]:
    """Sample words uniformly from a synthetic, numbered vocabulary."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_text(seed: object, num_words: int, vocab_size: int = 100_000) -> str:
    """Join the output of `generate_words` into a space-separated string."""
    return " ".join(generate_words(seed, num_words, vocab_size))


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: pa.Schema = DOCUMENT_SCHEMA,
    files: int = 3,
) -> DataFrame:
    """Create a DataFrame backed by several Parquet files. Omitted trailing columns are filled with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return materialize(spark.createDataFrame(table).repartition(files), "sample")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal ones, to test for name collisions."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def build_edge_case_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Build rows that resolve to exactly ``texts``, adding a duplicate row, a reused id with null text and a null id."""
    doc_id, text = next(item for item in texts.items() if item[1])
    return [*texts.items(), (doc_id, text), (doc_id, None), (None, text)]


def read_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in ``data_dir``, keyed by document id."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
