"""Fit an L2-regularized linear model and convert it to a column expression.

The weights have a zero-mean Gaussian prior, so one estimator works for any dataset size. With no
examples the prediction is the offset; with many, the data outweighs the prior, even if all labels
are the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fitted weights are rounded because their last digits depend on task completion order.
_DIGITS = 6
_TOLERANCE = 1e-6


class Loss(NamedTuple):
    """Per-example SQL for a loss and its first two derivatives with respect to `margin`."""

    value: str
    slope: str
    curvature: str


WEIGHTED_SQUARED_LOSS = Loss(
    "weight * pow(margin - label, 2) / 2", "weight * (margin - label)", "weight"
)
LOGISTIC_LOSS = Loss(
    "log1p(exp(-abs(margin))) + greatest(margin, 0) - label * margin",
    "(1 + tanh(margin / 2)) / 2 - label",
    "(1 - pow(tanh(margin / 2), 2)) / 4",
)


def _build_margin_sql(terms: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(
        ["offset", *(f"{term} * {weight:.17e}" for term, weight in zip(terms, weights))]
    )


def fit_linear_predictor(
    examples: DataFrame, features: Sequence[str], loss: Loss, l2_penalty: float
) -> Column:
    """Fit the model and return `offset` + intercept + weighted features, for scoring via codegen.

    `examples` must contain `label`, `offset` and the features. `l2_penalty` is the inverse of the
    prior's variance. Each iteration of Newton's method runs one aggregation over all examples.
    """
    terms = ["1", *features]
    sum_exprs = [loss.value, *(f"slope * {term}" for term in terms)]
    sum_exprs += [
        f"curvature * {a} * {b}" for a, b in combinations_with_replacement(terms, 2)
    ]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored = examples.selectExpr(
            "*", f"{_build_margin_sql(terms, weights)} AS margin"
        )
        scored = scored.selectExpr(
            "*", f"{loss.slope} AS slope", f"{loss.curvature} AS curvature"
        )
        total_loss, *derivatives = scored.selectExpr(
            *(f"coalesce(sum({s}), 0d)" for s in sum_exprs)
        ).first()
        hessian = np.zeros((len(terms), len(terms)))
        hessian[np.triu_indices(len(terms))] = derivatives[len(terms) :]
        hessian += np.triu(hessian, 1).T + l2_penalty * np.eye(len(terms))
        gradient = derivatives[: len(terms)] + l2_penalty * weights
        return (
            total_loss + l2_penalty / 2 * weights @ weights,
            gradient,
            np.linalg.solve(hessian, gradient),
        )

    weights = np.zeros(len(terms))
    objective, gradient, step = evaluate(weights)
    while gradient @ step > _TOLERANCE * (1 + objective):
        candidate = evaluate(weights - step)
        if candidate[0] < objective:
            weights, (objective, gradient, step) = weights - step, candidate
        else:
            step = step / 2
    return F.expr(_build_margin_sql(terms, weights.round(_DIGITS)))
