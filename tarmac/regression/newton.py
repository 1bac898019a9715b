"""Logistic and robust regression by Newton's method.

The table is scanned once to get its distinct rows and their frequencies. Each step then sums the
loss, gradient and Hessian over those rows in one Spark aggregation.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.regression.design import Design
from tarmac.regression.least_squares import (
    NonUniqueSolutionError,
    solve,
    scale_to_unit_diagonal,
)
from tarmac.regression.products import CrossProducts, Summands, compute_design_products
from tarmac.runtime import checkpoint

_MAX_STEPS = 100
_MAX_LINE_SEARCH_STEPS = 30

# A logistic fit has converged when no term changes the log odds by more than _SHORT_STEP.
# Convergence is quadratic, so the remaining error is much smaller. Large steps with negligible
# improvement mean the coefficients are diverging.
_SHORT_STEP = 1e-5
_LONG_STEP = 0.1
_NO_GAIN = 1e-12
_SEPARATION_MESSAGE = (
    "the likelihood has no finite maximum: the terms separate the two outcomes"
)

# A Huber fit has converged when the per-row improvement is below this fraction of the squared
# threshold. The loss is unsuitable as a scale because one outlier can make it arbitrarily large.
_IMPROVEMENT_TOLERANCE = 1e-13

# Relative tolerance for rounding error accumulated when summing the loss.
_LOSS_PRECISION = 1e-12

# Residuals beyond the threshold have zero curvature, which could make the Hessian singular. They
# get this fraction of their iteratively reweighted least squares (IRLS) weight instead.
_OUTLIER_CURVATURE = 0.001


class LossFit(NamedTuple):
    coefs: np.ndarray
    n: int
    mean_loss: float | None


class _NewtonStep(NamedTuple):
    """A proposed step with the resulting coefficients, predicted loss and predicted improvement."""

    move: np.ndarray
    coefs: np.ndarray
    loss: float
    gain: float


class _LineSearchPoint(NamedTuple):
    """The loss and its directional derivative at a given step length."""

    length: float
    loss: float
    slope: float


def fit_logistic(df: DataFrame, design: Design) -> LossFit:
    """Fit an unpenalised logistic regression to a 0/1 or boolean response by maximum likelihood.

    Raises `NonUniqueSolutionError` if terms are collinear or separate the two classes, since the
    likelihood then has no unique finite maximum.
    """
    patterns = checkpoint(design.patterns(df))
    ols_products = _compute_weighted_products(patterns, design, weight=F.lit(1.0))
    initial_coefs = _initialise_logistic_coefs(ols_products)
    term_scales = np.ones(len(initial_coefs))
    numeric_slice = slice(1, 1 + len(design.numeric))
    term_scales[numeric_slice] = np.sqrt(
        np.diag(ols_products.matrix)[numeric_slice] / ols_products.n
    )

    sign = F.col(design.response).cast("double") * 2 - 1
    margin = sign * F.col("_fitted")
    error_prob = 1 / (1 + F.exp(margin))
    loss = F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    summands = _weight_by_frequency(
        error_prob / (1 + F.exp(-margin)), sign * error_prob, loss
    )
    try:
        for step in _iter_newton_steps(
            patterns, design, summands, initial_coefs, solve
        ):
            step_norm = np.abs(step.move * term_scales).max()
            if step_norm < _SHORT_STEP:
                return LossFit(step.coefs, ols_products.n, step.loss / ols_products.n)
            if step_norm > _LONG_STEP and step.gain < _NO_GAIN:
                break
    except NonUniqueSolutionError as exc:
        raise NonUniqueSolutionError(_SEPARATION_MESSAGE) from exc
    raise NonUniqueSolutionError(_SEPARATION_MESSAGE)


def fit_huber(df: DataFrame, design: Design, threshold: float) -> LossFit:
    """Minimise the Huber loss, which is quadratic for residuals up to `threshold` and linear beyond.

    If the minimiser is not unique, one of the solutions is returned.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    patterns = checkpoint(design.patterns(df))
    response = F.col(design.response).cast("double")
    delta = F.lit(float(threshold))
    # Initialise from a linear fit that downweights large responses to limit outlier influence.
    weighted_products = _compute_weighted_products(
        patterns, design, delta / F.greatest(F.abs(response), delta)
    )
    n = int(weighted_products.sums[-1, -1])
    if n == 0:
        return LossFit(np.zeros(len(design.terms)), 0, None)

    residual = response - F.col("_fitted")
    abs_residual = F.abs(residual)
    clipped = F.least(abs_residual, delta)
    curvature = F.when(abs_residual <= delta, 1.0).otherwise(
        _OUTLIER_CURVATURE * delta / abs_residual
    )
    summands = _weight_by_frequency(
        curvature, F.signum(residual) * clipped, clipped * (abs_residual - clipped / 2)
    )
    initial_coefs = _solve_min_norm(weighted_products)
    for step in _iter_newton_steps(
        patterns, design, summands, initial_coefs, _solve_min_norm
    ):
        if step.gain <= _IMPROVEMENT_TOLERANCE * n * threshold**2:
            break
    return LossFit(step.coefs, n, max(step.loss, 0.0) / n)


def _initialise_logistic_coefs(ols_products: CrossProducts) -> np.ndarray:
    """Take one Newton step from the intercept-only model, which equals a rescaled OLS fit."""
    coefs = solve(ols_products)
    positive_rate = ols_products.matrix[0, -1] / ols_products.n
    if not 0 < positive_rate < 1:
        raise NonUniqueSolutionError(_SEPARATION_MESSAGE)
    coefs[0] -= positive_rate
    coefs /= positive_rate * (1 - positive_rate)
    coefs[0] += np.log(positive_rate / (1 - positive_rate))
    return coefs


def _weight_by_frequency(
    curvature: Column, neg_gradient: Column, loss: Column
) -> Summands:
    frequency = F.col("copies").cast("double")
    return Summands(frequency * curvature, frequency * neg_gradient, frequency * loss)


def _compute_weighted_products(
    patterns: DataFrame, design: Design, weight: Column
) -> CrossProducts:
    """Compute weighted least-squares cross-products, with the row count in place of y'y."""
    response = F.col(design.response).cast("double")
    return compute_design_products(
        patterns, design, _weight_by_frequency(weight, weight * response, F.lit(1))
    )


def _solve_min_norm(products: CrossProducts) -> np.ndarray:
    scaled, norms = scale_to_unit_diagonal(products.matrix[:-1, :-1])
    return (
        np.linalg.lstsq(scaled, products.matrix[:-1, -1] / norms, rcond=1e-13)[0]
        / norms
    )


def _iter_newton_steps(
    patterns: DataFrame,
    design: Design,
    summands: Summands,
    coefs: np.ndarray,
    solver: Callable[[CrossProducts], np.ndarray],
) -> Iterator[_NewtonStep]:
    """Yield up to `_MAX_STEPS` proposed Newton steps, leaving the convergence check to the caller."""

    def compute_expansion(trial_coefs: np.ndarray) -> CrossProducts:
        return compute_design_products(
            patterns.withColumn("_fitted", design.predict(trial_coefs)),
            design,
            summands,
        )

    expansion = compute_expansion(coefs)
    for _ in range(_MAX_STEPS):
        direction = solver(expansion)
        current = _evaluate_step_length(0.0, expansion, direction)
        yield _NewtonStep(
            direction,
            coefs + direction,
            current.loss + current.slope / 2,
            -current.slope / 2,
        )
        coefs, expansion = _run_line_search(
            compute_expansion, coefs, direction, current
        )
    raise RuntimeError(f"the fit did not converge in {_MAX_STEPS} steps")


def _evaluate_step_length(
    step_length: float, expansion: CrossProducts, direction: np.ndarray
) -> _LineSearchPoint:
    return _LineSearchPoint(
        step_length,
        float(expansion.matrix[-1, -1]),
        -float(expansion.matrix[:-1, -1] @ direction),
    )


def _run_line_search(
    compute_expansion: Callable[[np.ndarray], CrossProducts],
    coefs: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
) -> tuple[np.ndarray, CrossProducts]:
    """Search along `direction` until the loss flattens out. The full step is usually accepted.

    After an overshoot, the next trial point is the intersection of the tangents that bracket the
    minimum. This also locates the kink that a single extreme outlier can cause.
    """
    step_length, lower, upper = 1.0, start, None
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        trial_coefs = coefs + step_length * direction
        expansion = compute_expansion(trial_coefs)
        current = _evaluate_step_length(step_length, expansion, direction)
        if (
            abs(current.slope) <= -start.slope / 2
            and current.loss * (1 - _LOSS_PRECISION) <= start.loss
        ):
            break
        lower, upper = (current, upper) if current.slope < 0 else (lower, current)
        if upper is None:
            step_length *= 8
        else:
            width = upper.length - lower.length
            fraction = ((lower.loss - upper.loss) / width + upper.slope) / (
                upper.slope - lower.slope
            )
            step_length = lower.length + width * np.clip(fraction, 0.01, 0.99)
    return trial_coefs, expansion
