"""Unregularized regression on a small number of features, computed from Gram matrices.

Each pass is one aggregate over all rows that returns a matrix with one row and column per term; only that small system
is solved on the driver. For collinear features, such as hours that add up to 24, the minimum-norm solution is used.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

INTERCEPT = "intercept"

# Singular values below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-12
# Newton's method converges quadratically, so after a step this small the remaining error is close to rounding error.
_CONVERGENCE_TOLERANCE = 1e-6
_MOST_STEPS = 30


class RegressionFit(NamedTuple):
    """A fitted model. The intercept and feature coefficients are all None if there is no finite solution."""

    coefficients: dict[str, float | None]
    row_count: int
    r_squared: float | None = None


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], target: str
) -> RegressionFit:
    """Fit ordinary least squares with an intercept in one pass. `r_squared` is None if the target is constant."""
    row_count, gram_matrix = _product_sums(
        rows, [*_terms(features), f"`{target}`"], weight="1"
    )
    if not row_count:
        return RegressionFit(dict.fromkeys((INTERCEPT, *features)), 0)
    coefficients = _solve_normal_equations(gram_matrix)
    sum_of_squares = gram_matrix[-1, -1]
    mean_correction = gram_matrix[0, -1] ** 2 / row_count
    has_variance = sum_of_squares - mean_correction > _RANK_TOLERANCE * sum_of_squares
    r_squared = (
        float(
            (coefficients @ gram_matrix[:-1, -1] - mean_correction)
            / (sum_of_squares - mean_correction)
        )
        if has_variance
        else None
    )
    return RegressionFit(
        dict(zip((INTERCEPT, *features), coefficients.tolist())), row_count, r_squared
    )


def fit_logistic(
    rows: DataFrame, features: Sequence[str], outcome: str
) -> RegressionFit:
    """Fit a maximum-likelihood logistic regression to a boolean column using Newton's method.

    This typically takes fewer than ten passes. If the classes are separable, the coefficients diverge and are returned
    as None. Failure to converge for any other reason raises `ArithmeticError`.
    """
    terms, coefficients = _terms(features), np.zeros(len(features) + 1)
    for _ in range(_MOST_STEPS):
        margin = _weighted_sum(coefficients, terms)
        # Clip the margin so that the weight, which the residual is divided by, never becomes zero.
        probabilities = rows.selectExpr(
            "*", f"1 / (1 + exp(-greatest(least({margin}, 35D), -35D))) AS _chance"
        )
        weighted = probabilities.selectExpr("*", "_chance * (1 - _chance) AS _weight")
        row_count, gram_matrix = _product_sums(
            weighted, [*terms, f"(double(`{outcome}`) - _chance) / _weight"], "_weight"
        )
        if not row_count:
            return RegressionFit(dict.fromkeys((INTERCEPT, *features)), 0)
        step = _solve_normal_equations(gram_matrix)
        coefficients += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return RegressionFit(
                dict(zip((INTERCEPT, *features), coefficients.tolist())), row_count
            )
    if not any(
        _separates_outcomes(rows, _weighted_sum(direction, terms), outcome)
        for direction in (coefficients, step)
    ):
        raise ArithmeticError(
            f"the logistic fit has not settled after {_MOST_STEPS} steps"
        )
    return RegressionFit(dict.fromkeys((INTERCEPT, *features)), row_count)


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> str:
    return " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), terms)
    )


def _separates_outcomes(rows: DataFrame, margin: str, outcome: str) -> bool:
    """Check for class separation: at least one signed margin is positive and none is negative beyond tolerance."""
    signed_margin = f"if(`{outcome}`, 1, -1) * ({margin})"
    min_margin, max_margin = rows.selectExpr(
        f"min({signed_margin})", f"max({signed_margin})"
    ).first()
    return max_margin > 0 and min_margin >= -_CONVERGENCE_TOLERANCE * max_margin


def _terms(features: Sequence[str]) -> list[str]:
    return ["1D", *(f"double(`{name}`)" for name in features)]


def _product_sums(
    rows: DataFrame, terms: Sequence[str], weight: str
) -> tuple[int, np.ndarray]:
    """Return the row count and the Gram matrix, which holds the weighted sums of the terms' pairwise products."""
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sum_exprs = [f"sum({weight} * {terms[i]} * {terms[j]})" for i, j in index_pairs]
    row_count, *totals = rows.selectExpr("count(*)", *sum_exprs).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, totals):
        gram_matrix[i, j] = gram_matrix[j, i] = total or 0.0
    return row_count, gram_matrix


def _solve_normal_equations(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve the normal equations, using the last term as the target."""
    return np.linalg.lstsq(
        gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=_RANK_TOLERANCE
    )[0]
