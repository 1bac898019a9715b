"""Lasso regression from cross-products, so a full regularisation path needs only one scan."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tarmac.regression.products import CrossProducts

_MAX_SWEEPS = 10_000
_TOLERANCE = 1e-10

# Keeps steps finite when terms are collinear. It shortens steps without changing the minimum.
_DAMPING = 1e-11


class LassoFit(NamedTuple):
    penalty: float
    coefs: np.ndarray
    objective: float


def fit_lasso_path(
    products: CrossProducts, penalties: Sequence[float]
) -> Iterator[LassoFit]:
    """For each penalty, minimise MSE / 2 + penalty * sum(|coef| * standard deviation).

    The intercept is unpenalised and constant terms get a coefficient of 0. Each fit is warm-started
    from the previous one, so passing penalties in descending order is fastest.
    """
    if products.n == 0:
        raise ValueError("there are no usable rows to fit")
    if min(penalties, default=1) <= 0:
        raise ValueError("penalties must be positive")
    moments = products.matrix / products.n
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    nonconstant = np.flatnonzero(
        np.diag(covariance)[:-1] > 1e-14 * np.diag(moments)[1:-1]
    )
    std_devs = np.sqrt(np.diag(covariance)[nonconstant])
    correlation = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
        std_devs, std_devs
    )
    response_cov = covariance[nonconstant, -1] / std_devs

    weights = np.zeros(len(nonconstant))
    for penalty in penalties:
        weights = _minimise(correlation, response_cov, penalty, weights)
        slopes = np.zeros(len(means) - 1)
        slopes[nonconstant] = weights / std_devs
        mse = covariance[-1, -1] - weights @ (2 * response_cov - correlation @ weights)
        objective = max(mse, 0.0) / 2 + penalty * np.abs(weights).sum()
        yield LassoFit(
            penalty, np.r_[means[-1] - slopes @ means[:-1], slopes], float(objective)
        )


def _minimise(
    correlation: np.ndarray,
    response_cov: np.ndarray,
    penalty: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent with soft thresholding until the KKT conditions hold.

    Coordinate descent finds the active set quickly but converges slowly on correlated terms, so
    each sweep is followed by a direct solve on the active set.
    """

    def satisfies_kkt(weights: np.ndarray) -> bool:
        neg_gradient = response_cov - correlation @ weights
        violations = np.where(
            weights,
            np.abs(neg_gradient - penalty * np.sign(weights)),
            np.abs(neg_gradient) - penalty,
        )
        return violations.max(initial=0.0) <= _TOLERANCE * np.abs(response_cov).max(
            initial=penalty
        )

    weights = initial_weights.copy()
    for _ in range(_MAX_SWEEPS):
        for index, row in enumerate(correlation):
            unpenalised = weights[index] + response_cov[index] - row @ weights
            weights[index] = unpenalised - min(max(unpenalised, -penalty), penalty)
        _solve_active_set(correlation, response_cov, penalty, weights)
        if satisfies_kkt(weights):
            return weights
    raise RuntimeError(f"the fit with penalty {penalty} did not converge")


def _solve_active_set(
    correlation: np.ndarray,
    response_cov: np.ndarray,
    penalty: float,
    weights: np.ndarray,
) -> None:
    """Optimise the active weights in place with their signs fixed, dropping any that reach 0."""
    while len(active := np.flatnonzero(weights)):
        neg_gradient = (
            response_cov - correlation @ weights - penalty * np.sign(weights)
        )[active]
        hessian = correlation[np.ix_(active, active)] + _DAMPING * np.eye(len(active))
        step = np.linalg.solve(hessian, neg_gradient)
        shrinkage = -step / weights[active]
        blocking_index = np.argmax(shrinkage)
        if shrinkage[blocking_index] < 1:
            weights[active] += step
            return
        weights[active] += step / shrinkage[blocking_index]
        weights[active[blocking_index]] = 0.0
