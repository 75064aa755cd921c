"""Leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, ch. 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds
only the requested eigenvalues, and inverse iteration finds their eigenvectors, which are
back-transformed with the same reflections.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_BISECTIONS = 64
_INVERSE_ITERATIONS = 4

# Minimum eigenvalue gap, relative to the matrix norm, at which inverse iteration yields orthogonal
# vectors without reorthogonalisation.
_CLUSTER_GAP = 1e-3


@dataclass(frozen=True, eq=False)
class Tridiagonal:
    """A non-zero symmetric tridiagonal matrix, stored as its diagonal and off-diagonal."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def bound(self) -> float:
        """Upper bound on the absolute value of any eigenvalue."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift from the shifted matrix's negative pivots."""
        min_pivot = _EPSILON**2 * self.bound
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diag_entry, off_diag_squared in zip(
            self.diagonal, np.append(0, self.beside**2)
        ):
            pivots = diag_entry - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots < 0
        return counts

    def leading_eigenvalues(self, k: int) -> np.ndarray:
        """Return the `k` largest eigenvalues in descending order, using vectorised bisection."""
        target_ranks = len(self.diagonal) - 1 - np.arange(k)
        low = np.full(k, -2 * self.bound)
        high = np.full(k, 2 * self.bound)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            too_high = self.count_below(middle) > target_ranks
            low = np.where(too_high, low, middle)
            high = np.where(too_high, middle, high)
        return (low + high) / 2

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system with partial pivoting, clamping near-zero pivots."""
        min_pivot = _EPSILON * self.bound
        diagonal = [*(self.diagonal - shift), 0.0]
        off_diagonal = [*self.beside, 0.0, 0.0]
        # Each row holds three adjacent coefficients and its right-hand side.
        upper_rows, row = [], (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for next_row in zip(
            off_diagonal, diagonal[1:], off_diagonal[1:], [*rhs[1:], 0.0]
        ):
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            pivot = row[0] if abs(row[0]) > min_pivot else min_pivot
            upper_rows.append((pivot, *row[1:]))
            first, second, value = (
                b - next_row[0] / pivot * a for a, b in zip(row[1:], next_row[1:])
            )
            row = (first, second, 0.0, value)
        solution = [0.0, 0.0]
        for pivot, second, third, value in reversed(upper_rows):
            solution.append(
                (value - second * solution[-1] - third * solution[-2]) / pivot
            )
        return np.array(solution[:1:-1])

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return one unit eigenvector per row for eigenvalues given in descending order.

        The vectors are orthogonal even for repeated eigenvalues.
        """
        vectors = np.random.default_rng(0).standard_normal(
            (len(eigenvalues), len(self.diagonal))
        )
        shift, cluster_start = np.inf, 0
        for i, eigenvalue in enumerate(eigenvalues):
            if shift - eigenvalue > _CLUSTER_GAP * self.bound:
                cluster_start = i
            # Perturb repeated shifts, which would otherwise amplify an eigenvector already found.
            shift = min(eigenvalue, shift - 10 * _EPSILON * self.bound)
            cluster = vectors[cluster_start:i]
            for _ in range(_INVERSE_ITERATIONS):
                vector = self.solve(shift, vectors[i])
                for _ in range(2):
                    vector -= cluster @ vector @ cluster
                vectors[i] = vector / np.linalg.norm(vector)
        return vectors


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors that produce it.

    Each vector covers only the trailing dimensions that its reflection acts on.
    """
    work, reflectors = matrix.astype(np.float64), []
    for i in range(1, len(work) - 1):
        column, submatrix = work[i:, i - 1], work[i:, i:]
        if np.linalg.norm(column[1:]) <= _EPSILON**2:
            continue
        reflector = column.copy()
        column[0] = -np.copysign(np.linalg.norm(column), column[0])
        reflector[0] -= column[0]
        reflector /= np.linalg.norm(reflector)
        product = 2 * (submatrix @ reflector)
        update = np.outer(reflector, product - reflector @ product * reflector)
        submatrix -= update + update.T
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal(), work.diagonal(-1)), reflectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` largest eigenvalues in descending order, with unit eigenvectors as rows.

    Signs are chosen so that each vector's largest-magnitude entry is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(k), np.eye(k, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.leading_eigenvalues(k)
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        trailing = vectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    largest = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return values * scale, vectors * np.sign(largest)
