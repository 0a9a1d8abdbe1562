"""Cluster titles by their regional sales shares using k-means.

Spark first aggregates the titles into a coarse grid of at most a few thousand cells. Running k-means with
multiple restarts on those cells is cheap and avoids a poor local optimum. The best centroids are then
refined over all titles in Spark, which takes two or three passes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.measures import ratio, row_sum
from playtally.functions.predicates import all_not_null
from playtally.operators.totals import sum_by
from playtally.schema import REGIONS
from playtally.sources.scratch import materialize

SHARES = tuple(region.replace("_sales", "_share") for region in REGIONS)

_GRID_STEPS = 16
_NUM_RESTARTS = 10
_MAX_PASSES = 100
# Refinement stops once at most this fraction of the titles would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005


def regional_shares(sales: DataFrame) -> DataFrame:
    """Return regional sales shares for titles whose four regional totals are non-null, non-negative and not all 0."""
    titles = sum_by(
        sales.filter(all_not_null("name")),
        ["name"],
        {region: region for region in REGIONS},
    )
    total = row_sum(REGIONS)
    shares = (
        ratio(F.col(region), total).alias(share)
        for region, share in zip(REGIONS, SHARES)
    )
    return titles.filter((F.least(*REGIONS) >= 0) & (total > 0)).select("name", *shares)


def taste_clusters(sales: DataFrame, k: int = 4) -> DataFrame:
    """Return `regional_shares` with a ``cluster`` from 0 to ``k - 1``.

    No cluster is empty if there are at least ``k`` distinct share vectors.
    """
    titles = materialize(regional_shares(sales), "shares")
    grid_keys = [F.floor(F.col(share) * _GRID_STEPS) for share in SHARES]
    _, sizes, means = _group_means(titles, grid_keys)
    if not len(sizes):
        return titles.withColumn("cluster", F.lit(0))
    return titles.withColumn(
        "cluster", _refine_clusters(titles, _best_initialisation(means, sizes, k), k)
    )


def _refine_clusters(titles: DataFrame, centroids: np.ndarray, k: int) -> Column:
    """Run Lloyd's algorithm over all titles and return an assignment that is stable under its own centroids."""
    previous = F.lit(-1)
    for _ in range(_MAX_PASSES):
        centroids = _add_missing_centroids(titles, centroids, k)
        current = _nearest_centroid(centroids)["cluster"]
        transitions, sizes, means = _group_means(titles, [previous, current])
        old, new = transitions.T
        if (
            len(set(old) - {-1}) == len(centroids)
            and sizes[old != new].sum() <= _CONVERGENCE_TOLERANCE * sizes.sum()
        ):
            return previous
        previous = current
        centroids = _compute_centroids(means, sizes, new)
    raise RuntimeError(f"the clusters did not settle in {_MAX_PASSES} passes")


def _add_missing_centroids(
    titles: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Repeatedly add the title farthest from its nearest centroid as a new centroid, up to ``k`` in total."""
    while len(centroids) < k:
        distance, *point = titles.agg(
            F.max(F.array(_nearest_centroid(centroids)["distance"], *SHARES))
        ).first()[0]
        if distance < 1e-24:
            break
        centroids = np.vstack([centroids, point])
    return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` index."""
    shares = [F.col(share) for share in SHARES]
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        distance = row_sum(
            F.pow(share - value, 2) for share, value in zip(shares, centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster"))
        )
    return F.array_min(F.array(*candidates))


def _group_means(
    titles: DataFrame, keys: list[Column]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect each group's keys, size and mean shares, sorted by key. The number of groups must be bounded."""
    aliased_keys = (key.alias(f"key_{index}") for index, key in enumerate(keys))
    groups = titles.groupBy(*aliased_keys).agg(F.count("*"), *map(F.avg, SHARES))
    stats = np.array(sorted(groups.collect())).reshape(-1, len(groups.columns))
    return stats[:, : len(keys)], stats[:, len(keys)], stats[:, -len(SHARES) :]


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the weighted mean of each non-empty cluster."""
    masks = (labels == label for label in np.unique(labels))
    return np.array(
        [np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks]
    )


def _best_initialisation(cells: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on the grid cells, weighted by title count."""
    rng = np.random.default_rng(0)

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def sample_cell(weights: np.ndarray) -> np.ndarray:
        return cells[[rng.choice(len(cells), p=weights / weights.sum())]]

    def run_kmeans() -> np.ndarray:
        centroids = sample_cell(sizes)
        while (
            len(centroids) < k
            and (costs := sizes * sq_distances(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack([centroids, sample_cell(costs)])
        for _ in range(_MAX_PASSES):
            centroids, previous = (
                _compute_centroids(
                    cells, sizes, sq_distances(centroids).argmin(axis=1)
                ),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda c: sizes @ sq_distances(c).min(axis=1),
    )
