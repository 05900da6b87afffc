"""Eigendecomposition of a scatter matrix using pivoted Cholesky factorisation and one-sided Jacobi rotations.

Working on the factor gives even tiny eigenvalues full relative accuracy (Demmel and Veselić 1992). Whitening requires
this because it divides by their square roots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A dimension is treated as linearly dependent once its residual falls to this fraction of its original scatter.
_RANK_TOLERANCE = 1e-11
_MAX_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a factor ``L`` with ``L @ L.T == scatter`` and as many columns as the rank, along with its pivots.

    Each step pivots on the dimension with the largest residual scatter. ``L[pivots]`` is lower triangular.
    """
    diagonal = scatter.diagonal()
    factor = np.zeros(scatter.shape)
    residual = diagonal.astype(float)
    pivots = []
    while (is_independent := residual > _RANK_TOLERANCE * diagonal).any():
        pivot = int(np.argmax(residual * is_independent))
        rank = len(pivots)
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / np.sqrt(residual[pivot])
        column[pivots] = 0
        factor[:, rank] = column
        residual -= column**2
        residual[pivot] = 0
        pivots.append(pivot)
    return factor[:, : len(pivots)], np.array(pivots, int)


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to column pairs until all columns are orthogonal, preserving ``factor @ factor.T``."""
    columns = factor.T.copy()
    tolerance = np.finfo(float).eps * max(len(factor), 8)
    for _ in range(_MAX_SWEEPS):
        converged = True
        for first, second in _round_robin_pairs(len(columns)):
            a, b = columns[first], columns[second]
            aa = np.vecdot(a, a)
            bb = np.vecdot(b, b)
            ab = np.vecdot(a, b)
            converged &= (np.abs(ab) <= tolerance * np.sqrt(aa) * np.sqrt(bb)).all()
            # Also rotate pairs within tolerance: a small-norm column must retain no component of a large-norm one.
            angle = (
                np.arctan2(2 * ab * np.copysign(1, bb - aa), np.abs(bb - aa))[:, None]
                / 2
            )
            columns[first] = np.cos(angle) * a - np.sin(angle) * b
            columns[second] = np.cos(angle) * b + np.sin(angle) * a
        if converged:
            return columns.T
    raise ArithmeticError(f"The columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as columns.

    Signs are chosen so that the largest-magnitude entry of each eigenvector is positive.
    """
    rotated = orthogonalise(pivoted_cholesky(scatter)[0])
    if not rotated.size:
        return np.empty(0), rotated
    eigenvalues = (rotated**2).sum(axis=0)
    signs = np.sign(
        rotated[np.abs(rotated).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    order = np.argsort(-eigenvalues, kind="stable")
    return eigenvalues[order], (rotated * signs / np.sqrt(eigenvalues))[:, order]


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of column indices exactly once, in round-robin rounds of disjoint pairs."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        first = indices[: len(indices) // 2]
        second = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(first, second) < num_columns
        yield first[in_bounds], second[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)
