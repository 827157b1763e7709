"""Singular values and right singular vectors of the small R factor from a blockwise QR.

Householder reflections reduce the factor to bidiagonal form. The differential qd algorithm with
shifts (dqds; Fernando and Parlett, 1994) computes even the smallest singular values to nearly full
precision, and twisted factorisations (Dhillon and Parlett, 2004) give each vector in linear time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps
# Eigenvectors are explicitly orthogonalised when their eigenvalues are within this relative gap.
CLUSTER_GAP = 1e-3
# Shifting a repeated eigenvalue by this relative offset amplifies all its eigenvectors equally.
CLUSTER_SHIFT = 256 * EPSILON
INVERSE_ITERATIONS = 3


class Bidiagonal(NamedTuple):
    """An upper bidiagonal matrix B, stored as its ``diagonal`` and superdiagonal (``above``)."""

    diagonal: np.ndarray
    above: np.ndarray


def bidiagonalise(matrix: np.ndarray) -> tuple[Bidiagonal, np.ndarray]:
    """Factorise a square matrix as U B V' by Householder reflections; return B and orthogonal V."""
    work = matrix.astype(float)
    basis = np.eye(len(matrix))
    for k in range(len(work) - 1):
        left = _householder_vector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(left, left @ work[k:, k:])
        right = _householder_vector(work[k, k + 1 :])
        for columns in (work[k:, k + 1 :], basis[:, k + 1 :]):
            columns -= 2 * np.outer(columns @ right, right)
    return Bidiagonal(work.diagonal().copy(), work.diagonal(1).copy()), basis


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal that reflects ``vector`` onto the first axis, or zeros if aligned."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def squared_singular_values(matrix: Bidiagonal) -> np.ndarray:
    """Return the eigenvalues of B'B in descending order, using dqds on B's squared entries q and e.

    Sweeps drive e to zero while accumulating their shifts. A block is split at any e too small to
    affect an eigenvalue at machine precision, and a 1x1 block yields its eigenvalue directly.
    """
    values = []
    blocks = [((matrix.diagonal**2).tolist(), (matrix.above**2).tolist(), 0.0)]
    while blocks:
        q, e, shift_sum = blocks.pop()
        if not e:
            values += [shift_sum + pivot for pivot in q]
            continue
        shift = _newton_shift(q, e)
        idx = min(range(len(e)), key=e.__getitem__)
        if e[idx] <= EPSILON**2 * (shift_sum + shift):
            blocks += [
                (q[: idx + 1], e[:idx], shift_sum),
                (q[idx + 1 :], e[idx + 1 :], shift_sum),
            ]
        elif transformed := _dqds_sweep(q, e, shift):
            blocks.append((*transformed, shift_sum + shift))
        else:
            blocks.append((*_dqds_sweep(q, e, 0.0), shift_sum))
    return np.sort(values)[::-1]


def _newton_shift(q: Sequence[float], e: Sequence[float]) -> float:
    """Return the Newton step towards the smallest eigenvalue: 1 / trace of the inverse."""
    if min(q) == 0:
        return 0.0
    term = trace = 0.0
    for pivot, off_diagonal in zip(q, [0.0, *e]):
        term = (1 + off_diagonal * term) / pivot if off_diagonal else 1 / pivot
        trace += term
    return (1 - 4 * len(q) * EPSILON) / trace


def _dqds_sweep(
    q: Sequence[float], e: Sequence[float], shift: float
) -> tuple[list, list] | None:
    """Lower every eigenvalue by ``shift`` in one dqds transform; return None if it overshoots."""
    new_q, new_e, d = [], [], q[0] - shift
    for off_diagonal, next_q in zip(e, q[1:]):
        if d < 0:
            return None
        pivot = d + off_diagonal
        new_q.append(pivot)
        new_e.append(next_q * (off_diagonal / pivot))
        d = next_q * (d / pivot) - shift
    return ([*new_q, d], new_e) if d >= 0 else None


class Twisted(NamedTuple):
    """Twisted factorisation N D N' of B'B - shift * I, eliminated from both ends to ``twist``."""

    twist: int
    multipliers: np.ndarray
    pivots: np.ndarray

    @classmethod
    def of(cls, matrix: Bidiagonal, shift: float) -> "Twisted":
        """Run the stationary and progressive qd transforms and twist at the smallest residual."""
        q, e = matrix.diagonal**2, matrix.above**2
        off_diagonal = matrix.diagonal[:-1] * matrix.above
        size = len(q)
        tiny = EPSILON**2 * shift
        stationary = np.full(size, -shift)
        progressive = np.full(size, q[-1] - shift)
        top_pivots = np.empty(size - 1)
        bottom_pivots = np.empty(size - 1)
        for i in range(size - 1):
            top_pivots[i] = q[i] + stationary[i] or tiny
            stationary[i + 1] = stationary[i] / top_pivots[i] * e[i] - shift
        for i in reversed(range(size - 1)):
            bottom_pivots[i] = e[i] + progressive[i + 1] or tiny
            progressive[i] = progressive[i + 1] / bottom_pivots[i] * q[i] - shift
        residuals = stationary + progressive + shift
        twist = int(np.abs(residuals).argmin())
        pivots = np.concatenate([top_pivots[:twist], bottom_pivots[twist:]])
        return cls(
            twist,
            off_diagonal / pivots,
            np.insert(pivots, twist, residuals[twist] or tiny),
        )

    def null_vector(self) -> np.ndarray:
        """Return the eigenvector if the shift is an isolated eigenvalue, using only products."""
        return self._outwards(np.eye(1, len(self.pivots), self.twist)[0])

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the factorised linear system for the right-hand side ``rhs``."""
        vector = rhs.copy()
        for i in range(self.twist):
            vector[i + 1] -= self.multipliers[i] * vector[i]
        for i in reversed(range(self.twist, len(vector) - 1)):
            vector[i] -= self.multipliers[i] * vector[i + 1]
        return self._outwards(vector / self.pivots)

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for i in reversed(range(self.twist)):
            vector[i] -= self.multipliers[i] * vector[i + 1]
        for i in range(self.twist, len(vector) - 1):
            vector[i + 1] -= self.multipliers[i] * vector[i]
        return vector


def right_singular_vectors(matrix: Bidiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return orthonormal eigenvectors, as columns, for the largest positive ``eigenvalues`` of B'B.

    A twisted factorisation cannot distinguish repeated eigenvalues. Clustered eigenvalues therefore
    use inverse iteration, orthogonalising against the vectors already computed for the cluster.
    """
    vectors = np.zeros((len(matrix.diagonal), len(eigenvalues)))
    for i, value in enumerate(eigenvalues):
        cluster_vectors = vectors[
            :, np.flatnonzero(eigenvalues[:i] - value <= CLUSTER_GAP * value)
        ]
        if cluster_vectors.size:
            factors = Twisted.of(matrix, value * (1 + CLUSTER_SHIFT))
            vector = np.random.default_rng(i).standard_normal(len(vectors))
            for _ in range(INVERSE_ITERATIONS):
                vector = factors.solve(_orthonormalise(vector, cluster_vectors))
        else:
            vector = Twisted.of(matrix, value).null_vector()
        vectors[:, i] = _orthonormalise(vector, cluster_vectors)
    return vectors


def _orthonormalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise against ``basis``, running Gram-Schmidt twice to limit cancellation error."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector / np.linalg.norm(vector)
