"""Conjugate gradient least squares for factors with too many levels for a dense matrix."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tarmac.regression.design import INTERCEPT, Design
from tarmac.regression.least_squares import NonUniqueSolutionError
from tarmac.regression.sparse import (
    LABELLED_COEFS_SCHEMA,
    decode_term_labels,
    compute_sparse_products,
)
from tarmac.regression.sparse_terms import SparseTerms
from tarmac.runtime import create_local_df

# Each iteration runs a Spark job if the cross-products stay distributed, so a higher limit for
# collecting them to the driver pays off here.
_MAX_COLLECTED_ENTRIES = 5_000_000

_RESIDUAL_TOLERANCE = 1e-14
_MAX_RECOVERY_ERROR = 1e-5


def fit_sparse(df: DataFrame, design: Design) -> DataFrame:
    """Fit the complete rows in one scan and return `predictor`, `level` and `coef` for each term.

    Factor levels are inferred from the data, with the smallest as the baseline. The normal
    equations are solved to the precision of the sums. To detect collinearity, the solver is also
    run on a system with known random coefficients; `NonUniqueSolutionError` is raised if it fails
    to recover them.
    """
    predictors = [INTERCEPT, *design.columns[:-1]]
    entries, _ = compute_sparse_products(design.complete(df), design)
    terms = SparseTerms(entries, predictors, _MAX_COLLECTED_ENTRIES)
    norms = np.sqrt(terms.squares[:-1])

    def gram_matvec(vector: np.ndarray) -> np.ndarray:
        """Multiply X'X by a vector, with each column of X scaled to unit norm."""
        return terms.times(np.append(vector / norms, 0.0))[:-1] / norms

    known_coefs = np.random.default_rng(0).standard_normal(len(norms))
    is_collinear = (
        np.abs(
            _solve_conjugate_gradient(gram_matvec, gram_matvec(known_coefs))
            - known_coefs
        )
        > _MAX_RECOVERY_ERROR
    )
    if is_collinear.any():
        names = ", ".join(
            predictors[block] for block in np.unique(terms.blocks[:-1][is_collinear])
        )
        raise NonUniqueSolutionError(
            f"the fit is not unique: terms of these depend on each other: {names}"
        )

    moments = terms.times(np.append(np.zeros(len(norms)), 1.0))[:-1]
    coefs = zip(
        terms.labels, _solve_conjugate_gradient(gram_matvec, moments / norms) / norms
    )
    return decode_term_labels(
        create_local_df(df.sparkSession, coefs, LABELLED_COEFS_SCHEMA), predictors
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm solution of `matvec(x) = rhs`."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    norm_sq = initial_norm_sq = residual @ residual
    for _ in range(10 * len(rhs) + 100):
        if norm_sq <= _RESIDUAL_TOLERANCE**2 * initial_norm_sq:
            return solution
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution += step * direction
        residual -= step * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ residual
        direction = residual + norm_sq / prev_norm_sq * direction
    raise NonUniqueSolutionError(
        "the fit is not unique: its terms depend on each other, or nearly so"
    )
