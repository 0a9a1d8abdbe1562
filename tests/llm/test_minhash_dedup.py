"""Tests for near-duplicate document detection with weighted MinHash."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from playtally.llm import queries, shingles
from playtally.llm.minhash_dedup import (
    MinHashOptions,
    drop_near_duplicates,
    find_near_duplicates,
    weighted_minhash,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_words,
    generate_text,
    read_texts,
    with_conflicting_columns,
    build_edge_case_rows,
)


def cluster_brute_force(texts, threshold=0.8):
    """Cluster documents using the exact similarity of every pair of distinct texts that share a shingle."""
    normalised = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }
    counts_by_text = {}
    texts_by_shingle = defaultdict(list)
    for text in set(normalised.values()):
        words = re.findall("[^ ]+", text.lower())
        counts_by_text[text] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        for shingle in counts_by_text[text]:
            texts_by_shingle[shingle].append(text)

    def sum_tfidf(shingle_counts):
        return sum(
            n
            * (
                1
                + math.log((1 + len(counts_by_text)) / (1 + len(texts_by_shingle[key])))
            )
            for key, n in shingle_counts.items()
        )

    roots = {text: doc_id for doc_id, text in sorted(normalised.items(), reverse=True)}
    for left, right in {
        pair
        for candidates in texts_by_shingle.values()
        for pair in combinations(candidates, 2)
    }:
        intersection = counts_by_text[left] & counts_by_text[right]
        union = counts_by_text[left] | counts_by_text[right]
        if (
            sum_tfidf(intersection) >= threshold * sum_tfidf(union)
            or intersection.total() >= threshold * union.total()
        ):
            merged_roots = {roots[left], roots[right]}
            roots = {
                text: min(merged_roots) if root in merged_roots else root
                for text, root in roots.items()
            }
    return [
        (doc_id, roots[text], doc_id == roots[text])
        for doc_id, text in normalised.items()
    ]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize("features", [3, 700])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(features):
    left_weights, right_weights = np.random.default_rng(features).lognormal(
        1, 1, (2, features)
    )
    ids = np.random.default_rng(0).integers(-(2**63), 2**63, features)
    match_rate = (
        weighted_minhash(ids, left_weights, 5_000)
        == weighted_minhash(ids[::-1], right_weights[::-1], 5_000)
    ).mean()
    assert match_rate == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum(),
        abs=0.025,
    )


def test_clusters_match_brute_force_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_BUCKET_TEXT_BYTES", 100_000)
    long_doc_words = generate_words("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "two words",
        "Two  WORDS",
        "words two",
        "la " * 100,
        "la " * 110,
        "la " * 300,
    ]
    texts += [
        " ".join(words)
        for words in (
            long_doc_words,
            apply_random_edits(long_doc_words, 0, 50),
            long_doc_words[:15_000] + generate_words("rest", 15_000),
        )
    ]
    for num_edits in range(10):
        base_words = generate_words(num_edits, 200)
        texts += [
            " ".join(base_words),
            " ".join(apply_random_edits(base_words, num_edits, num_edits)),
        ]
    texts += [generate_text("flood", 80)] * 50 + [generate_text("flood", 80) + " more"]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(('own', i), 40)}"
        for i in range(30)
    ]
    texts = dict(enumerate(texts, -20))
    assert_same_rows(
        find_near_duplicates(
            with_conflicting_columns(
                create_dataframe(spark, build_edge_case_rows(texts))
            )
        ),
        cluster_brute_force(texts),
    )


def test_finds_links_between_non_hub_documents_with_small_tiles(spark, as_if_large):
    # Each text is a few edits from an earlier one, so buckets contain both similar and dissimilar documents.
    rng = random.Random(3)
    close_variants = [generate_words("base", 150)]
    for seed in range(90):
        close_variants.append(
            apply_random_edits(rng.choice(close_variants), seed, rng.choice([1, 2, 3]))
        )
    rng.shuffle(close_variants)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(close_variants)}
    assert sum(is_kept for _, _, is_kept in cluster_brute_force(texts)) == 1

    # With more edits, the variants split into many clusters.
    distant_variants = [generate_words("looser", 150)]
    for seed in range(90):
        distant_variants.append(
            apply_random_edits(
                rng.choice(distant_variants), 100 + seed, rng.choice([2, 3, 4])
            )
        )
    rng.shuffle(distant_variants)
    texts |= {
        doc_id: " ".join(words)
        for doc_id, words in enumerate(distant_variants, len(close_variants))
    }
    expected = cluster_brute_force(texts)
    assert 5 < sum(is_kept for _, _, is_kept in expected) < 80
    assert_same_rows(
        find_near_duplicates(
            create_dataframe(spark, texts.items()), MinHashOptions(tile_shingles=3_000)
        ),
        expected,
    )


@pytest.mark.parametrize("copies", [20, 400])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, copies):
    # Two edits preserve at least 136 of 146 shingles, an unweighted Jaccard similarity of 0.87 with the original.
    base_words = generate_words("base", 150)
    cluster_texts = [
        " ".join(words)
        for words in (
            base_words,
            *(apply_random_edits(base_words, seed, 2) for seed in range(copies)),
        )
    ]
    texts = dict(
        enumerate(cluster_texts + [generate_text(("apart", i), 150) for i in range(20)])
    )
    cluster_ids = {
        doc_id: 0 if doc_id < len(cluster_texts) else doc_id for doc_id in texts
    }
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]
    assert_same_rows(
        find_near_duplicates(create_dataframe(spark, texts.items())), expected
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text("text", 100)
    docs = with_conflicting_columns(
        create_dataframe(
            spark, [(2, text), (1, text + " more"), (1, text + " more"), (3, "other")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(1, text + " more", "extra"), (3, "other", "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_dataframe(spark, [])).count() == 0


def test_query_matches_brute_force(spark, larger_data_dir):
    assert_same_rows(
        queries.near_copies(spark, larger_data_dir),
        cluster_brute_force(read_texts(larger_data_dir)),
    )
