"""Unpenalised least squares from cross-products."""

import math
from dataclasses import dataclass

import numpy as np

from tarmac.regression.products import CrossProducts

# Relative tolerances for treating an eigenvalue of X'X, scaled to a unit diagonal, as zero. Exact
# sums incur only decomposition error; inexact sums also carry accumulated rounding error.
_EXACT_SUM_TOLERANCE = 2e-15
_INEXACT_SUM_TOLERANCE = 1e-12


class NonUniqueSolutionError(ValueError):
    """The data do not uniquely determine the coefficients."""


@dataclass(frozen=True)
class InferenceResult:
    """A fit with classical standard errors. Statistics with a zero denominator are `None`."""

    coefs: list[float]
    std_errors: list[float | None]
    t_values: list[float | None]
    sigma: float | None
    r_squared: float | None


def scale_to_unit_diagonal(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return X'X with each term scaled to unit norm, and the norms. All-zero terms stay zero."""
    norms = np.sqrt(np.diagonal(gram, axis1=-2, axis2=-1))
    norms = np.where(norms > 0, norms, 1.0)
    return gram / norms[..., :, None] / norms[..., None, :], norms


def solve_batched(products: CrossProducts) -> np.ndarray:
    """Solve for the coefficients of one matrix or a stack, returning NaN for non-unique fits."""
    sums = products.sums
    if not np.isfinite(sums).all():
        raise ValueError(
            "the cross-products are not finite: the rows hold NaN or huge values"
        )
    gram = sums[..., :-1, :-1]
    moments = sums[..., :-1, -1:]
    scaled, norms = scale_to_unit_diagonal(gram)
    is_exact = ((gram == np.rint(gram)) & (np.abs(gram) < 2.0**53)).all(axis=(-2, -1))
    eigenvalues = np.linalg.eigvalsh(scaled)
    tolerance = (
        np.where(is_exact, _EXACT_SUM_TOLERANCE, _INEXACT_SUM_TOLERANCE)
        * eigenvalues[..., -1]
    )
    is_full_rank = (eigenvalues[..., 0] > tolerance)[..., None, None]
    scaled = np.where(is_full_rank, scaled, np.eye(len(products.names)))

    # Iterative refinement with extended-precision residuals recovers the accuracy lost to nearly
    # collinear terms.
    coefs = np.zeros_like(moments)
    for _ in range(3):
        residual = (moments - gram.astype(np.longdouble) @ coefs).astype(float)
        coefs += np.linalg.solve(scaled, residual / norms[..., None]) / norms[..., None]
    return np.where(is_full_rank, coefs, np.nan)[..., 0] * products.units


def solve(products: CrossProducts) -> np.ndarray:
    """Return the coefficients, or raise `NonUniqueSolutionError` naming the offending terms."""
    coefs = solve_batched(products)
    if np.isnan(coefs).any():
        raise NonUniqueSolutionError(
            f"the fit is not unique: {_describe_collinearity(products)}"
        )
    return coefs


def invert_gram_matrix(products: CrossProducts) -> np.ndarray:
    """Return the inverse of X'X, which must have full rank."""
    scaled, norms = scale_to_unit_diagonal(products.matrix[:-1, :-1])
    return np.linalg.inv(scaled) / np.outer(norms, norms)


def residual_sum_squares(products: CrossProducts, coefs: np.ndarray) -> float:
    """Return the residual sum of squares for any `coefs`, or 0 if it is within rounding error."""
    augmented_coefs = np.append(-coefs / products.units, 1.0).astype(np.longdouble)
    rss = float(augmented_coefs @ products.sums @ augmented_coefs)
    return rss if rss > np.finfo(float).eps * products.sums[-1, -1] else 0.0


def infer(products: CrossProducts) -> InferenceResult:
    """Fit the model and estimate standard errors, assuming independent, homoscedastic errors."""
    coefs = solve(products)
    rss = residual_sum_squares(products, coefs)
    null_model_coefs = np.r_[
        products.sums[0, -1] / products.n, np.zeros(len(coefs) - 1)
    ]
    tss = residual_sum_squares(products, null_model_coefs)
    residual_dof = products.n - len(coefs)
    sigma = math.sqrt(rss / residual_dof) if residual_dof else None
    unscaled_errors = np.sqrt(np.diag(invert_gram_matrix(products))).tolist()
    std_errors = [None if sigma is None else sigma * error for error in unscaled_errors]
    return InferenceResult(
        coefs=coefs.tolist(),
        std_errors=std_errors,
        t_values=[
            coef / error if error else None for coef, error in zip(coefs, std_errors)
        ],
        sigma=sigma,
        r_squared=1 - rss / tss if tss else None,
    )


def nan_to_none(values: np.ndarray) -> list[float | None]:
    return [None if math.isnan(value) else value for value in values.tolist()]


def _describe_collinearity(products: CrossProducts) -> str:
    gram = products.sums[:-1, :-1]
    names = np.array(products.names)
    if not gram.any():
        return "there are no usable rows"
    if not np.diag(gram).all():
        return f"these terms never vary: {', '.join(names[np.diag(gram) == 0])}"
    null_loadings = np.abs(
        np.linalg.eigh(scale_to_unit_diagonal(gram)[0]).eigenvectors[:, 0]
    )
    return f"these terms depend on each other: {', '.join(names[null_loadings > 1e-6])}"
