"""Tests for learned binary codes and near-duplicate embedding detection."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from playtally.llm import queries
from playtally.llm.embedding_dedup import EmbeddingOptions, find_similar_vectors
from playtally.llm.quantisation import fit_quantiser, learn_rotation, normalise_rows
from tests.compare import assert_same_rows
from tests.llm.samples import create_dataframe, with_conflicting_columns

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def compute_expected_adjacency(vectors, labels):
    vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_learned_rotation_is_orthogonal_and_outperforms_random_rotations():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((2_000, 16)) * np.linspace(0.2, 2, 16)
    rotation = learn_rotation(points, rng)
    baseline_scores = [
        np.abs(points @ np.linalg.qr(rng.standard_normal((16, 16)))[0]).mean()
        for _ in range(20)
    ]
    assert np.allclose(rotation.T @ rotation, np.eye(16))
    assert np.abs(points @ rotation).mean() > max(baseline_scores)


def test_code_bits_are_balanced_for_skewed_vectors():
    sample = normalise_rows(
        np.random.default_rng(2).standard_normal((3_000, 32)) * np.linspace(0.1, 2, 32)
        + 1
    )
    bit_frequencies = (
        fit_quantiser(sample, 8, 0.93, 0.99).keys(sample)[..., None] >> np.arange(8) & 1
    ).mean(axis=0)
    assert 0.4 < bit_frequencies.min() and bit_frequencies.max() < 0.6


def test_recall_against_brute_force_with_near_threshold_pairs_and_dense_cluster(
    spark, as_if_large
):
    rng = np.random.default_rng(3)
    base_vectors = normalise_rows(rng.standard_normal((600, 64)))
    dense_cluster = rotate_vectors(
        np.repeat(base_vectors[:1], 500, axis=0), rng.uniform(0.95, 1, 500), rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors, rng.uniform(0.92, 0.94, 600), rng),
            dense_cluster,
            dense_cluster[:50],
        ]
    ).astype("f4")
    labels = np.concatenate(
        [np.arange(600) % 3, np.arange(600) % 3, np.zeros(550, int)]
    )
    embeddings_df = create_dataframe(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )

    result_pdf = (
        find_similar_vectors(embeddings_df, EmbeddingOptions(tile_vectors=100))
        .toPandas()
        .sort_values("vec_id")
    )
    link_counts = result_pdf["n_links"].to_numpy()
    expected = compute_expected_adjacency(vectors, labels).sum(axis=1)
    assert (link_counts <= expected).all()
    assert (
        link_counts.sum() >= 0.97 * expected.sum()
        and link_counts[1:600].sum() >= 0.95 * expected[1:600].sum()
    )
    components = result_pdf["component_id"].to_numpy()
    assert (
        components[601:1200]
        == np.where(link_counts[601:1200], np.arange(1, 600), np.arange(601, 1200))
    ).all()
    assert (components[1200:] == 0).all() and (
        result_pdf["kept"] == (result_pdf["vec_id"] == components)
    ).all()


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    base_vector = [1.0, 2.0, 0.0]
    nan = float("nan")
    inf = float("inf")
    linked_rows = [
        (-1, base_vector, 1),
        (2, base_vector, 1),
        (3, [1e30, 2e30, -0.0], 1),
        (4, [1e-30, 2e-30, 0.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, 2.0, None],
        [1.0, 2.0, nan],
        [1.0, inf, 0.0],
        [-inf, 1.0, 0.0],
    ]
    isolated_rows = [
        *((vector, 1) for vector in invalid_vectors * 2),
        (base_vector, None),
        (base_vector, None),
        (base_vector, 2),
        ([*base_vector, 0.0], 1),
        ([1.0], 1),
    ]
    isolated_rows = [
        (vec_id, *row)
        for vec_id, row in enumerate([*isolated_rows, ([-1.0, -2.0, 0.0], 1)], 10)
    ]
    embeddings_df = with_conflicting_columns(
        create_dataframe(
            spark,
            [*linked_rows, *isolated_rows, (2, base_vector, 1), (None, base_vector, 1)],
            EMBEDDING_SCHEMA,
        )
    )
    expected = [(vec_id, 3, -1, vec_id == -1) for vec_id, *_ in linked_rows]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows]
    assert_same_rows(find_similar_vectors(embeddings_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_similar_vectors(create_dataframe(spark, [], EMBEDDING_SCHEMA)).count() == 0
    )


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    link_counts = compute_expected_adjacency(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    ).sum(axis=1)
    result_df = queries.similar_vectors(spark, data_dir).select("vec_id", "n_links")
    assert_same_rows(result_df, zip(table["vec_id"].to_pylist(), link_counts.tolist()))
