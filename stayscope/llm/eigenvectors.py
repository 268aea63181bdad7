"""Eigenvectors of a symmetric matrix, computed in single precision and refined to double precision.

Uses the iterative refinement of Ogita and Aishima (2018, 2019). Each step consists of matrix
products and doubles the number of correct digits. Because it divides by the eigenvalue gaps, each
cluster of close eigenvalues is rescaled and solved as a separate subproblem.
"""

import numpy as np

MAX_STEPS = 20

_EPSILON = np.finfo(np.float64).eps


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], float]:
    """Run one refinement step.

    Returns the refined eigenvectors, the column indices of each cluster, and the relative error
    before the step. Vectors in a cluster are only orthonormalized and rotated towards their common
    subspace.
    """
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(residual))
    max_abs = np.abs(values).max()
    error = 2 * (
        np.linalg.norm(projected - np.diag(values)) / max_abs + np.linalg.norm(residual)
    )

    # A step leaves an error of (error / gap)^2. The cap stops a cluster spanning all eigenvalues.
    min_gap = max_abs * np.clip(
        np.sqrt(error), np.sqrt(_EPSILON), 1 / (4 * len(matrix))
    )
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > min_gap) + 1)
    separated = np.ones(matrix.shape, np.bool_)
    for group in groups:
        separated[np.ix_(group, group)] = False
    gaps = values - values[:, None]
    correction = np.divide(
        projected + values * residual, gaps, out=residual / 2, where=separated
    )
    clusters = [group for group in groups if len(group) > 1]
    return vectors + vectors @ correction, clusters, error


def _compute_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    # Shifting and scaling preserve eigenvectors and help float32 resolve eigenvalue differences.
    identity = np.eye(len(matrix))
    matrix = matrix - np.median(np.diag(matrix)) * identity
    if not matrix.any():
        return identity
    matrix = matrix / np.abs(matrix).max()

    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    for _ in range(MAX_STEPS):
        vectors, clusters, error = refine_eigenvectors(matrix, vectors)
        for cluster in clusters:
            basis = vectors[:, cluster]
            shift = basis[:, 0] @ matrix @ basis[:, 0]
            projected = basis.T @ (matrix @ basis - shift * basis)
            vectors[:, cluster] = basis @ _compute_eigenvectors(
                (projected + projected.T) / 2
            )
        if error <= 32 * len(matrix) * _EPSILON:
            return vectors
    raise ArithmeticError(f"the eigenvectors did not settle in {MAX_STEPS} steps")


def eigendecomposition(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis.
    """
    vectors = _compute_eigenvectors(matrix)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
