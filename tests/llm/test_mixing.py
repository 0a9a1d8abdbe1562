"""Tests for mixing sources according to target weights."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm import queries
from playtally.llm.mixing import (
    MixOptions,
    cyclic_weights,
    mix_sources,
    mixed_blocks,
    mixed_documents,
    permute_index,
    count_sampled_words,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import create_dataframe, with_conflicting_columns

OPTIONS = MixOptions(block_words=16, shard_blocks=64)
SOURCE_SIZES = {
    "Z": [3, 4],
    "a": [9_000, *range(60)],
    "b": [0],
    "null": [16] * 90,
    "é": [700] * 8,
    None: [45] * 70,
}


def build_numbered_rows():
    """Build rows in which each word encodes its document ID and position."""
    sizes = [
        (source, size)
        for source, doc_sizes in SOURCE_SIZES.items()
        for size in doc_sizes
    ]
    return [
        (
            doc_id,
            "\n".join(f"{doc_id}:{position}" for position in range(size)),
            "en",
            source,
        )
        for doc_id, (source, size) in enumerate(sizes)
    ]


def compute_expected_targets(sizes):
    """Compute per-source targets by capping and redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while weights:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2.0 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(rows):
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        assert (
            row.target == pytest.approx(targets[row.source])
            and abs(sampled_counts[row.source] - row.target) <= 0.5
        )


@pytest.fixture(scope="module")
def mix(spark):
    rows = build_numbered_rows()
    docs = with_conflicting_columns(
        create_dataframe(
            spark, [*rows, rows[0], (None, "no id", "en", "a"), (-1, None, None, "a")]
        )
    )
    return mix_sources(docs, cyclic_weights(docs), OPTIONS)


def test_indexes_are_permuted_for_any_size(spark):
    sizes_df = spark.sql("SELECT explode(array(1L, 2L, 3L, 64L, 1001L)) AS size")
    indexes_df = sizes_df.selectExpr("size", "explode(sequence(0L, size - 1)) AS index")
    permuted_cols = [
        permute_index(F.col("index"), F.col("size"), F.lit(key)).alias(key)
        for key in "ab"
    ]
    for size, rows in (
        indexes_df.select("size", "index", *permuted_cols).toPandas().groupby("size")
    ):
        assert sorted(rows["a"]) == sorted(rows["b"]) == list(range(size))
        assert (
            size < 1_000
            or np.abs(
                np.corrcoef([rows["index"], rows["a"], rows["b"]]) - np.eye(3)
            ).max()
            < 0.12
        )


def test_each_source_meets_its_capped_target(mix):
    rows = count_sampled_words(mix).collect()
    sizes = [(doc_id, len(text.split())) for doc_id, text, *_ in build_numbered_rows()]
    assert sorted((row.doc_id, row.size) for row in rows) == [(-1, 0), *sizes]
    assert_meets_targets(rows)


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix):
    sampled_counts = Counter(
        {row.doc_id: row.taken for row in count_sampled_words(mix).collect()}
    )
    blocks = mixed_blocks(mix).collect()
    words_by_source = defaultdict(list)
    for _, text, _, source in build_numbered_rows():
        words_by_source[source] += text.split()
    for block in blocks:
        start = words_by_source[block.source].index(block.tokens[0])
        assert (
            start % 16 == 0
            and block.tokens
            == words_by_source[block.source][start : start + 16][: len(block.tokens)]
        )
    assert sum(len(block.tokens) < 16 for block in blocks) <= 2 * len(SOURCE_SIZES)
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert (
        max(word_counts.values()) == 2
        and Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == +sampled_counts
    )

    docs, original_texts = mixed_documents(mix), {
        doc_id: text for doc_id, text, *_ in build_numbered_rows()
    }
    assert docs.columns == mix.docs.columns
    docs = collect_tuples(docs.select("doc_id", "text"))
    assert Counter(word for _, text in docs for word in text.split()) == word_counts
    assert all(
        text == original_texts[doc_id]
        for doc_id, text in docs
        if text.split() == original_texts[doc_id].split()
    )


@pytest.mark.parametrize("block_words", [3, 20_000])
def test_only_ascii_whitespace_separates_tokens(spark, block_words):
    texts = [
        "\t . a\r\n. ",
        " \x0b",
        "no\xa0break \x00 \x1f\u3000 😀\x0c日本",
        None,
        "..",
        " w  " * 25_000,
        "end\n",
    ]
    docs = create_dataframe(spark, list(enumerate(texts)))
    mix = mix_sources(
        docs, cyclic_weights(docs), MixOptions(volume=1, block_words=block_words)
    )
    words = [word.decode() for text in texts for word in (text or "").encode().split()]
    expected_blocks = [
        words[start : start + block_words]
        for start in range(0, len(words), block_words)
    ]
    assert sorted(block.tokens for block in mixed_blocks(mix).collect()) == sorted(
        expected_blocks
    )


def test_per_shard_source_counts_have_multinomial_variance(mix):
    slots_pdf = mix.spans.select("shard", "slot", "source").distinct().toPandas()
    assert slots_pdf["slot"].max() == 63
    source_fraction = (slots_pdf["source"] == "a").mean()
    counts = [
        (shard["source"] == "a").sum()
        for _, shard in slots_pdf.groupby("shard")
        if len(shard) == 64
    ]
    assert (
        len(counts) > 20
        and 0.4 < np.var(counts) / (64 * source_fraction * (1 - source_fraction)) < 2
    )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, mix, as_if_large
):
    docs = create_dataframe(spark, build_numbered_rows()[::-1], files=7)
    repartitioned_mix = mix_sources(docs, cyclic_weights(docs), OPTIONS)
    assert_same_rows(repartitioned_mix.spans, collect_tuples(mix.spans))
    plan = (
        mixed_blocks(repartitioned_mix)._jdf.queryExecution().executedPlan().toString()
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_windows_are_not_partitioned_by_source_alone(mix):
    plan = mix.spans._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"windowspecdefinition\((\w+)#\d+L?,", plan)) == {
        "_slice",
        "shard",
    }


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs = create_dataframe(
        spark,
        [
            (1, "a b c", "en", "wanted"),
            (2, "d e f g h", "en", "unlisted"),
            (3, "i", "en", "zero"),
        ],
    )
    weights_df = spark.sql(
        "VALUES ('wanted', 0.5), ('zero', 0.0), ('absent', 9.0)"
    ).toDF("source", "weight")
    sampled_counts_df = count_sampled_words(mix_sources(docs, weights_df)).select(
        "doc_id", "target", "taken"
    )
    assert_same_rows(sampled_counts_df, [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = create_dataframe(spark, rows)
    mix = mix_sources(docs, cyclic_weights(docs))
    assert_same_rows(
        count_sampled_words(mix).select("target", "taken"), [(0.0, 0)] * len(rows)
    )


def test_query_meets_source_targets(spark, data_dir):
    assert_meets_targets(queries.source_mix(spark, data_dir).collect())
