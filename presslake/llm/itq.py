"""Iterative quantisation (ITQ) of unit vectors into binary codes for multi-index hashing.

The sample is centred and projected onto its principal components, then rotated to minimize its
distance to the vertices of a hypercube. This balances the bits and keeps vectors away from the
hyperplanes where a bit flips. See Gong and Lazebnik, "Iterative Quantization", CVPR 2011.

Each code is split into one substring per hash table. Two codes collide if any substring differs by
at most one bit. See Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

_NARROWEST, _WIDEST = 16, 31
_MAX_TABLES = 16
_MAX_COMPONENTS = 128
_ITERATIONS = 25
_CALIBRATION_PAIRS = 4000
_SEED = 7


@dataclass(frozen=True)
class Quantiser:
    """Maps unit vectors to binary codes, using ``width`` columns of ``planes`` per hash table.

    Codes whose Hamming distance exceeds ``max_distance`` are not a candidate pair.
    """

    centre: np.ndarray
    planes: np.ndarray
    width: int
    max_distance: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one substring per hash table."""
        bits = ((vectors - self.centre) @ self.planes > 0).reshape(
            len(vectors), -1, self.width
        )
        return (bits @ (1 << np.arange(self.width))).astype(np.int32)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_quantiser(
    sample: np.ndarray, n_rows: int, min_cosine: float, recall: float
) -> Quantiser:
    """Fit a quantiser for ``n_rows`` vectors with the fewest hash tables that achieve ``recall``.

    Substrings are roughly log2(``n_rows``) bits wide, which keeps buckets small. Recall is
    measured on synthetic pairs at exactly ``min_cosine``, the worst case. If the maximum number of
    tables misses the target, the width is reduced, down to one bit, where every pair collides.
    """
    rng = np.random.default_rng(_SEED)
    centre = sample.mean(axis=0)
    left, right = _generate_pairs_at_cosine(sample, min_cosine, rng)
    plane_iter = _fit_hyperplanes(sample - centre, rng)
    planes = []
    for width in range(min(max(n_rows.bit_length() - 3, _NARROWEST), _WIDEST), 0, -1):
        for n_tables in range(1, _MAX_TABLES + 1):
            planes += islice(plane_iter, max(0, n_tables * width - len(planes)))
            quantiser = Quantiser(centre, np.array(planes[: n_tables * width]).T, width)
            distances = np.bitwise_count(quantiser.codes(left) ^ quantiser.codes(right))
            if np.mean(distances.min(axis=1) <= 1) >= recall:
                return replace(
                    quantiser, max_distance=int(distances.sum(axis=1).max()) + 2
                )
    raise ValueError(f"a recall of {recall} cannot be reached")


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit the ITQ rotation from a random start, alternating quantisation and Procrustes steps."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        vertices = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vh = np.linalg.svd(points.T @ vertices)
        rotation = u @ vh
    return rotation


def _fit_hyperplanes(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield hyperplanes from successive rotations, so codes can have more bits than components."""
    _, eigenvectors = np.linalg.eigh(centred.T @ centred)
    components = eigenvectors[:, -_MAX_COMPONENTS:]
    while True:
        yield from (components @ fit_rotation(centred @ components, rng)).T


def _generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic pairs with the given cosine similarity, distributed like the sample.

    The sample's own vectors are not used because they lie further from the fitted hyperplanes
    than unseen vectors do.
    """

    def resample() -> np.ndarray:
        jitter = rng.standard_normal((_CALIBRATION_PAIRS, sample.shape[1])) * 1e-3
        return sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] + jitter

    centre = sample.mean(axis=0)
    anchors = l2_normalize(centre + (resample() + resample() - 2 * centre) / np.sqrt(2))
    orthogonal = resample() - resample()
    orthogonal -= anchors * np.sum(orthogonal * anchors, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
