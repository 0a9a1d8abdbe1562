"""Binary codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), split into keys for Hamming tables."""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 30
_TRIAL_PAIRS = 4_000
_MAX_TABLES = 64
_RADIUS_SLACK = 1


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the signs of ``(vector - centre) @ projection``, with ``key_bits`` bits per table key.

    With high probability, similar vectors match on at least one key and their full codes are within Hamming distance
    ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int = 0

    @property
    def tables(self) -> int:
        """The number of Hamming tables."""
        return self.projection.shape[1] // self.key_bits

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one key per table."""
        bits = (vectors - self.centre) @ self.projection > 0
        return (
            bits.reshape(len(vectors), -1, self.key_bits)
            @ (1 << np.arange(self.key_bits))
        ).astype(np.int32)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. All-zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the quantisation error of centred ``points``, from a random initialisation.

    Alternates between assigning binary codes by sign and solving the orthogonal Procrustes problem for those codes.
    """
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray,
    key_bits: int,
    threshold: float,
    target_recall: float,
    max_components: int = 128,
) -> Quantiser:
    """Fit a quantiser on unit vectors, with enough tables to reach ``target_recall`` for pairs at ``threshold``.

    Each rotation of the top ``max_components`` principal components adds one bit per component. Recall is measured on
    sample vectors rotated by exactly the threshold angle. If `_MAX_TABLES` tables do not reach the target, the keys
    are shortened.
    """
    rng = np.random.default_rng(0)
    centre = sample.mean(axis=0)
    if len(sample) < 2 * sample.shape[1]:
        # Skip centring: the mean of a small sample is too biased towards its own vectors to use as the origin.
        centre = np.zeros_like(centre)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -max_components:]
    pairs = np.stack(_generate_pairs_at_cosine(sample, threshold, rng)) - centre

    projection = np.empty((len(centre), 0))
    while True:
        n_tables = min(projection.shape[1] // key_bits, _MAX_TABLES)
        codes = pairs @ projection[:, : n_tables * key_bits] > 0
        mismatches = (codes[0] != codes[1]).reshape(_TRIAL_PAIRS, n_tables, key_bits)
        cumulative_recall = np.logical_or.accumulate(
            ~mismatches.any(axis=2), axis=1
        ).mean(axis=0)
        if (cumulative_recall >= target_recall).any() or (
            n_tables == _MAX_TABLES and key_bits == 1
        ):
            n_tables = min(int((cumulative_recall < target_recall).sum()) + 1, n_tables)
            radius = (
                int(mismatches[:, :n_tables].sum(axis=(1, 2)).max()) + _RADIUS_SLACK
            )
            return Quantiser(
                centre, projection[:, : n_tables * key_bits], key_bits, radius
            )
        if n_tables == _MAX_TABLES:
            key_bits -= 1
        else:
            projection = np.hstack(
                [projection, components @ learn_rotation(centred @ components, rng)]
            )


def _generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with synthetic neighbours at the given ``cosine`` similarity.

    Each neighbour is rotated partly towards another sample vector and partly in a random direction.
    """
    anchors, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    directions = targets + normalise_rows(rng.standard_normal(anchors.shape))
    directions = normalise_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * directions
