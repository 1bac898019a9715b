"""Summary statistics and linear models for wide feature vectors."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quantiles import (
    Quantile,
    approximate_quantiles,
    continuous_quantiles,
)
from tarmac.operators.vectors import explode_vector, sum_vectors
from tarmac.plans.inputs import FEATURES_TABLE
from tarmac.regression.components import fit_pca
from tarmac.regression.descent import StoppingCriteria, run_block_descent
from tarmac.regression.lasso import fit_lasso_path
from tarmac.regression.least_squares import residual_sum_squares, solve
from tarmac.regression.products import MAX_DENSE_TERMS
from tarmac.regression.vectors import (
    VectorDesign,
    compute_product_entries,
    compute_shifted_vector_products,
    unshift_coefs,
)
from tarmac.runtime import create_local_df, make_scratch_path
from tarmac.sources.folders import write_parquet
from tarmac.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_WIDTH = 48


def vector_sum(spark: SparkSession, source: str) -> DataFrame:
    """Compute the element-wise sum and sum of squares of all vectors, skipping non-finite values."""
    return sum_vectors(read_table(spark, source, FEATURES_TABLE), "features")


def feature_medians(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact median of each feature, including high-cardinality features."""
    values = explode_vector(read_table(spark, source, FEATURES_TABLE), "features")
    return continuous_quantiles(values, ["pos"], "value", {"median": 0.5}).drop("mean")


def approx_feature_quantiles(
    spark: SparkSession,
    source: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each feature in a single scan, for choosing outlier bounds."""
    values = explode_vector(
        read_table(spark, source, FEATURES_TABLE), "features"
    ).dropna()
    quantile_specs = {str(pct): Quantile("value", pct / 100) for pct in percentiles}
    return (
        approximate_quantiles(values, ["pos"], quantile_specs, rank_error)
        .unpivot(["pos", "n_value"], list(quantile_specs), "pct", "estimate")
        .select(
            "pos", F.col("pct").cast("int"), F.col("n_value").alias("n"), "estimate"
        )
    )


def wide_cross_products(
    spark: SparkSession, source: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compute the cross-product matrix of the intercept, the features and the delay."""
    return compute_product_entries(
        read_table(spark, source, FEATURES_TABLE), _design(width)
    )


def wide_regression_least_squares(
    spark: SparkSession, source: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Regress the delay on all features by least squares. Fails if the solution is not unique.

    Logs the number of rows excluded for lacking a finite delay or `width` finite features.
    """
    observations = read_table(spark, source, FEATURES_TABLE)
    products, shift = compute_shifted_vector_products(observations, _design(width))
    log.info(
        "%d rows are usable and %d are not",
        products.n,
        observations.count() - products.n,
    )
    coefs = solve(products)
    rmse = math.sqrt(residual_sum_squares(products, coefs) / products.n)
    rows = [
        (*term, products.n, rmse)
        for term in zip(products.names, unshift_coefs(coefs, shift))
    ]
    return create_local_df(spark, rows, "term string, coef double, n long, rmse double")


def wide_regression_descent(
    spark: SparkSession,
    source: str,
    width: int = DEFAULT_WIDTH,
    tolerance: float = StoppingCriteria.tolerance,
    max_sweeps: int = StoppingCriteria.max_sweeps,
    block_size: int = MAX_DENSE_TERMS,
) -> DataFrame:
    """Regress the delay on all features by coordinate descent, which scales to any vector width.

    Models with up to `block_size` terms need a single scan; larger ones need one per block per sweep.
    """
    design = _design(width)
    criteria = StoppingCriteria(tolerance, max_sweeps)
    sweeps = run_block_descent(
        read_table(spark, source, FEATURES_TABLE), design, criteria, block_size
    )
    return sweeps[-1].to_frame(spark, design.names)


def wide_lasso_path(
    spark: SparkSession,
    source: str,
    width: int = DEFAULT_WIDTH,
    penalties: Sequence[float] = (4.0, 1.0, 0.25),
) -> DataFrame:
    """Fit a lasso model for each L1 penalty, for feature selection."""
    products, shift = compute_shifted_vector_products(
        read_table(spark, source, FEATURES_TABLE), _design(width)
    )
    rows = [
        (fit.penalty, name, coef, fit.objective)
        for fit in fit_lasso_path(products, penalties)
        for name, coef in zip(products.names, unshift_coefs(fit.coefs, shift))
    ]
    return create_local_df(
        spark, rows, "penalty double, term string, coef double, objective double"
    )


def wide_principal_components(
    spark: SparkSession,
    source: str,
    width: int = DEFAULT_WIDTH,
    n_components: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Project each observation onto the leading principal components of the standardised features.

    Only vectors with `width` finite elements are used. The components are written to `output`, with
    their eigenvalues and each feature's mean and standard deviation.
    """
    observations = read_table(spark, source, FEATURES_TABLE)
    components = fit_pca(observations, "features", width, n_components)
    write_parquet(
        components.to_frame(spark), output or make_scratch_path(spark, "components")
    )
    return components.scores(observations, "obs_id", "features")


def _design(width: int) -> VectorDesign:
    return VectorDesign("arr_delay", "features", width)
