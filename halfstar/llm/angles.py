"""Inner product bounds for integer vectors, based on their angles to reference directions.

Angles satisfy the triangle inequality. If two vectors are at angles `a` and `b` from a reference,
the angle between them is at least `|a - b|` and at most `min(a + b, 2 pi - a - b)`. The cosines of
those limits, multiplied by both norms, bound the inner product. Each step adds a tolerance larger
than its rounding error, so the bounds always contain the true score.
"""

import math

import numpy as np
import pyarrow as pa

from halfstar.llm.cells import as_matrix, fit_centres

# Near 0 and pi, a cosine error of e causes an angle error of sqrt(2e). _ANGLE_ERROR covers two such
# errors for vectors of up to a million dimensions; _RELATIVE_ERROR covers norms and products.
_ANGLE_ERROR = 1e-4
_RELATIVE_ERROR = 1e-9
_INTEGER_LIMIT = 2.0**63


def quantise(embeddings: pa.Array, scale: float) -> np.ndarray:
    """Quantise embeddings to int64 by multiplying by `scale` and rounding down."""
    scaled = np.floor(as_matrix(embeddings) * scale)
    _check_int64_range(scaled)
    return scaled.astype(np.int64)


def fit_references(sample: np.ndarray, n_references: int) -> np.ndarray:
    """Cluster the directions of `sample` into between 1 and `n_references` unit vectors."""
    directions, norms = _normalise(sample)
    references, centre_norms = _normalise(
        fit_centres(directions[norms > 0], n_references)
    )
    return references[centre_norms > 0] if centre_norms.any() else np.ones((1, 1))


def measure(
    vectors: np.ndarray, references: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's angle to every reference, and its norm."""
    directions, norms = _normalise(vectors)
    n_dims = min(vectors.shape[1], references.shape[1])
    return (
        np.arccos(np.clip(directions[:, :n_dims] @ references[:, :n_dims].T, -1, 1)),
        norms,
    )


def angle_bounds(
    query_angle: np.ndarray, min_angle: np.ndarray, max_angle: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the angle between a query and a set of vectors.

    The query is at `query_angle` from a reference, and the vectors are between `min_angle` and
    `max_angle` from the same reference.
    """
    return np.maximum(query_angle - max_angle, min_angle - query_angle), np.minimum(
        query_angle + max_angle, 2 * math.pi - query_angle - min_angle
    )


def score_bounds(
    min_angle: np.ndarray,
    max_angle: np.ndarray,
    min_norm_product: np.ndarray,
    max_norm_product: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer bounds on the inner product, given bounds on the angle and norm product."""
    min_cosine = np.cos(np.minimum(max_angle + _ANGLE_ERROR, math.pi)) - _RELATIVE_ERROR
    max_cosine = np.cos(np.maximum(min_angle - _ANGLE_ERROR, 0)) + _RELATIVE_ERROR
    return (
        np.ceil(
            np.minimum(min_cosine * min_norm_product, min_cosine * max_norm_product)
        ),
        np.floor(
            np.maximum(max_cosine * min_norm_product, max_cosine * max_norm_product)
        ),
    )


def inner_products(
    vectors: np.ndarray, anchor: np.ndarray, score_bound: float
) -> np.ndarray:
    """Compute exact int64 inner products. `score_bound` bounds their magnitude, up to rounding."""
    n_dims = min(vectors.shape[1], len(anchor))
    if score_bound >= _INTEGER_LIMIT / 2:
        _check_int64_range(
            vectors[:, :n_dims].astype(object) @ anchor[:n_dims].astype(object)
        )
    return np.einsum("ij,j", vectors[:, :n_dims], anchor[:n_dims])


def _normalise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _check_int64_range(values: np.ndarray) -> None:
    if np.abs(values).max(initial=0) >= _INTEGER_LIMIT:
        raise OverflowError(
            "A component or score exceeds 64 bits; mine with a smaller scale"
        )
