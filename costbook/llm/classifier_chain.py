"""Logistic regression classifier chains (Read et al., 2009), trained on a bounded sample of rows.

Each model takes the features and the predicted probabilities of the preceding categories. Training
on the true labels of those categories, or on in-sample predictions, would overweight these inputs
relative to their reliability on unseen rows, so each model is trained on out-of-fold predictions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

_NEWTON_STEPS = 30
_GRADIENT_STEPS = 40
_CLUSTERING_STEPS = 15
_CLUSTERING_ATTEMPTS = 8

# Stop fitting when a step's expected improvement is below this fraction of the loss.
_TOLERANCE = 0.005

# Features less than three times as frequent in positives mostly reflect language or topic.
MIN_LIKELIHOOD_RATIO = 3


@dataclass(frozen=True, eq=False)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @cached_property
    def _row_starts(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.rows, prepend=-1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[0])
        terms = self.values * weights.take(self.columns)
        sums[self.rows[self._row_starts]] = np.add.reduceat(terms, self._row_starts)
        return sums

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights.take(self.rows), self.shape[1]
        )

    def scaled(self, column_scales: np.ndarray) -> SparseMatrix:
        nonzero = np.flatnonzero(column_scales[self.columns])
        columns = self.columns[nonzero]
        return SparseMatrix(
            self.rows[nonzero],
            columns,
            self.values[nonzero] * column_scales[columns],
            self.shape,
        )

    def followed_by(self, dense: np.ndarray) -> SparseMatrix:
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        order = np.append(self.rows, rows).argsort(kind="stable")
        return SparseMatrix(
            np.append(self.rows, rows)[order],
            np.append(self.columns, self.shape[1] + columns)[order],
            np.append(self.values, dense)[order],
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _newton_direction(
    inputs: SparseMatrix, curvature: np.ndarray, gradient: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for a Newton step by conjugate gradients, forming only the Hessian's diagonal."""
    diagonal = (
        replace(inputs, values=inputs.values**2).transposed_times(curvature) + penalty
    )
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient / diagonal
    error = initial_error = residual @ direction
    for _ in range(_GRADIENT_STEPS):
        if error <= 0.01 * initial_error:
            break
        hvp = (
            inputs.transposed_times(curvature * inputs.times(direction))
            + penalty * direction
        )
        step_size = error / (direction @ hvp)
        step = step + step_size * direction
        residual = residual - step_size * hvp
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    return step


def _fit_logistic(
    inputs: SparseMatrix, label: np.ndarray, mask: np.ndarray, penalty: float
) -> np.ndarray:
    def compute_loss(weights: np.ndarray) -> float:
        logits = inputs.times(weights)
        return (
            mask @ (np.logaddexp(0, logits) - label * logits)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs.times(weights))
        gradient = inputs.transposed_times(mask * (probs - label)) + penalty * weights
        step = _newton_direction(inputs, mask * probs * (1 - probs), gradient, penalty)
        current_loss = compute_loss(weights)
        if gradient @ step <= _TOLERANCE * current_loss:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def log_ratio_lower_bound(
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
    total_positives: np.ndarray,
    total_negatives: np.ndarray,
) -> np.ndarray:
    """Return a lower confidence bound on each feature's log-likelihood ratio, clipped at 0.

    The ratio compares positives to negatives. Scaling features by this bound (Wang and Manning,
    2012) identifies discriminative words from only a few labels.
    """
    prior = 2 / (total_positives + total_negatives + 2)
    smoothed = positive_counts + prior * (total_positives + 1)
    ratio = (
        smoothed
        / (total_positives + 1)
        / (negative_counts / (total_negatives + 1) + prior)
    )
    return np.maximum(np.log(ratio / MIN_LIKELIHOOD_RATIO) - 2 / np.sqrt(smoothed), 0)


def _compute_feature_scales(
    features: SparseMatrix, label: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    class_masks = mask & label, mask & ~label
    num_features = features.shape[1]
    counts = (
        np.bincount(features.columns, m[features.rows], num_features)
        for m in class_masks
    )
    return log_ratio_lower_bound(*counts, *(m.sum() for m in class_masks))


def spherical_kmeans(features: SparseMatrix, mask: np.ndarray, k: int) -> np.ndarray:
    """Cluster the rows selected by `mask`. Return a boolean column per cluster, largest first."""
    scaled = features.scaled(
        _compute_feature_scales(features, mask, np.ones(len(mask), bool))
    )
    selected = mask[scaled.rows]
    rows = scaled.rows[selected]
    columns = scaled.columns[selected]
    values = scaled.values[selected]
    norms = np.sqrt(np.bincount(rows, values**2))
    unit_vectors = SparseMatrix(rows, columns, values / norms[rows], features.shape)
    is_eligible = np.isin(np.arange(len(mask)), rows)
    rng = np.random.default_rng(0)

    def compute_centroid_similarity(cluster: np.ndarray) -> np.ndarray:
        centroid = unit_vectors.transposed_times(cluster)
        return unit_vectors.times(centroid / (np.linalg.norm(centroid) or 1))

    def run_kmeans() -> tuple[float, np.ndarray]:
        similarities = np.zeros((k, len(mask)))
        for cluster_id in range(k):
            distances = is_eligible * (1.001 - similarities.max(axis=0))
            seed_row = rng.choice(len(mask), p=distances / distances.sum())
            similarities[cluster_id] = compute_centroid_similarity(
                np.arange(len(mask)) == seed_row
            )
        for _ in range(_CLUSTERING_STEPS):
            assignments = is_eligible & (
                similarities.argmax(axis=0) == np.arange(k)[:, None]
            )
            similarities = np.array(
                [compute_centroid_similarity(c) for c in assignments]
            )
        return similarities.max(axis=0).sum(), assignments

    if not (k and is_eligible.any()):
        return np.zeros((len(mask), k), bool)
    _, best = max(
        (run_kmeans() for _ in range(_CLUSTERING_ATTEMPTS)),
        key=lambda result: result[0],
    )
    return best[np.argsort(-best.sum(axis=1), kind="stable")].T


def _append_previous_predictions(
    features: SparseMatrix, earlier: list[np.ndarray]
) -> SparseMatrix:
    return features.followed_by(np.column_stack([*earlier, np.ones(features.shape[0])]))


@dataclass(frozen=True, eq=False)
class ClassifierChain:
    """Per-category weights for the features, the preceding probabilities and the intercept."""

    links: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        labels: np.ndarray,
        folds: np.ndarray,
        penalty: float,
        kinds: int = 0,
    ) -> tuple[ClassifierChain, np.ndarray]:
        """Fit the chain and return it with its out-of-fold probabilities.

        `labels` has one boolean column per category. Each model selects the features with a
        positive `log_ratio_lower_bound` on its own training rows. The first `kinds` categories are
        subcategories of the last one, and only select features that are also predictive of it.
        """
        links: list[np.ndarray] = []
        previous_probs: list[np.ndarray] = []

        def fit_link(
            inputs: SparseMatrix, label: np.ndarray, train_mask: np.ndarray
        ) -> np.ndarray:
            scale = _compute_feature_scales(features, label, train_mask)
            if len(links) < kinds:
                scale *= (
                    _compute_feature_scales(features, labels[:, -1], train_mask) > 0
                )
            scale = np.append(scale, np.ones(len(previous_probs) + 1))
            return scale * _fit_logistic(
                inputs.scaled(scale), label, train_mask, penalty
            )

        for label in labels.T:
            inputs, oof_probs = _append_previous_predictions(
                features, previous_probs
            ), np.zeros(len(label))
            for fold in np.unique(folds):
                holdout = folds == fold
                oof_probs[holdout] = _sigmoid(
                    inputs.times(fit_link(inputs, label, ~holdout))
                )[holdout]
            links.append(fit_link(inputs, label, np.ones(len(label), bool)))
            previous_probs.append(oof_probs)
        return cls(tuple(links)), np.column_stack(previous_probs)

    def predict(self, features: SparseMatrix) -> list[np.ndarray]:
        """Return one array of per-row probabilities for each category."""
        probs: list[np.ndarray] = []
        for weights in self.links:
            probs.append(
                _sigmoid(_append_previous_predictions(features, probs).times(weights))
            )
        return probs
