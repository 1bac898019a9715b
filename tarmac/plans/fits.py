"""Regression jobs for the delay model (arrival delay on distance and weekday) and its variants."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    COMPLETE_FLIGHTS_FILTER,
    DELAY_MODEL,
    FLIGHT_DATE_COLUMNS,
    LATE_THRESHOLD_MINUTES,
)
from tarmac.plans.inputs import (
    flight_records,
    raw_lines,
    parse_regression_sample,
    load_regression_sample,
)
from tarmac.regression.bootstrap import fit_bootstrap
from tarmac.regression.conjugate import fit_sparse
from tarmac.regression.design import Design, Factor, Numeric
from tarmac.regression.grouped import fit_by_key, fit_clustered
from tarmac.regression.least_squares import infer, nan_to_none, solve
from tarmac.regression.newton import LossFit, fit_huber, fit_logistic
from tarmac.regression.periods import ModelHistory, cross_validate
from tarmac.regression.products import (
    CrossProducts,
    compute_design_products,
    infer_levels_and_compute_products,
)
from tarmac.runtime import ResultTooLargeError, create_local_df, make_scratch_path

FIT_SCHEMA = "term string, coef double, n long"


def build_flight_design(
    response: str, numeric: Sequence[str], categorical: Sequence[str]
) -> Design:
    """Build a design on flight columns, using the delay model's scaling and unset factor levels."""
    scaled_terms = {term.column: term for term in DELAY_MODEL.numeric}
    numeric_terms = tuple(scaled_terms.get(name, Numeric(name)) for name in numeric)
    return Design(response, numeric_terms, tuple(Factor(name) for name in categorical))


def delay_regression_least_squares(spark: SparkSession, source: str) -> DataFrame:
    """Fit the delay model on raw lines by least squares; raise if the solution is not unique."""
    sample = parse_regression_sample(raw_lines(spark, source))
    return fit_least_squares(spark, compute_design_products(sample, DELAY_MODEL))


def fit_least_squares(spark: SparkSession, products: CrossProducts) -> DataFrame:
    """Return each term's least-squares coefficient and the sample size."""
    rows = [
        (name, coef, products.n) for name, coef in zip(products.names, solve(products))
    ]
    return create_local_df(spark, rows, FIT_SCHEMA)


def design_matrix(
    spark: SparkSession, source: str, design: Design = DELAY_MODEL
) -> DataFrame:
    """Build the design matrix so the model can be fitted with an external tool."""
    return design.matrix(load_regression_sample(spark, source))


def cross_products(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the regression sample into the cross-product matrix for the normal equations."""
    return compute_design_products(
        load_regression_sample(spark, source), DELAY_MODEL
    ).to_frame(spark)


def regression_inference(spark: SparkSession, source: str) -> DataFrame:
    """Fit the delay model on the archive, with standard errors, t values and goodness of fit."""
    products = compute_design_products(
        load_regression_sample(spark, source), DELAY_MODEL
    )
    fit = infer(products)
    terms = zip(products.names, fit.coefs, fit.std_errors, fit.t_values)
    return create_local_df(
        spark,
        [(*term, products.n, fit.sigma, fit.r_squared) for term in terms],
        "term string, coef double, std_error double, t_value double,"
        " n long, sigma double, r_squared double",
    )


def regression_bootstrap(
    spark: SparkSession, source: str, n_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Fit the delay model and estimate standard errors by bootstrap resampling of the flights."""
    fit = fit_bootstrap(
        load_regression_sample(spark, source), DELAY_MODEL, n_resamples, seed
    )
    rows = zip(DELAY_MODEL.names, fit.coefs, nan_to_none(fit.std_errors))
    return create_local_df(spark, rows, "term string, coef double, std_error double")


def regression_clustered_errors(
    spark: SparkSession, source: str, clusters: Sequence[str] = FLIGHT_DATE_COLUMNS
) -> DataFrame:
    """Fit the delay model with cluster-robust standard errors.

    A storm can delay a whole day's flights, so assuming independence understates standard errors.
    """
    fit = fit_clustered(load_regression_sample(spark, source), DELAY_MODEL, clusters)
    terms = zip(DELAY_MODEL.names, fit.coefs, nan_to_none(fit.std_errors))
    schema = "term string, coef double, std_error double, n long, n_clusters long"
    return create_local_df(
        spark, [(*term, fit.n, fit.n_clusters) for term in terms], schema
    )


def regression_with_factors(
    spark: SparkSession,
    source: str,
    response: str = "arr_delay",
    numeric: Sequence[str] = ("distance", "dep_delay"),
    categorical: Sequence[str] = ("day_of_week", "month", "unique_carrier"),
) -> DataFrame:
    """Fit a linear model on any regression sample columns; raise if the solution is not unique.

    Each categorical column uses its smallest level as the reference. Flights with a missing value
    in any model column are dropped; an invalid month or an empty carrier is treated as missing.
    Falls back to sparse cross-products if there are too many levels for a dense matrix.
    """
    flights = load_regression_sample(spark, source).withColumns(
        {
            "month": F.when(F.col("month").between(1, 12), F.col("month")),
            "unique_carrier": F.nullif("unique_carrier", F.lit("")),
        }
    )
    requested_design = build_flight_design(response, numeric, categorical)
    try:
        design, products = infer_levels_and_compute_products(flights, requested_design)
    except ResultTooLargeError:
        return fit_sparse(flights, requested_design)
    rows = [
        (term.predictor, term.level, coef)
        for term, coef in zip(design.terms, solve(products))
    ]
    return create_local_df(spark, rows, "predictor string, level string, coef double")


def regression_per_origin(spark: SparkSession, source: str) -> DataFrame:
    """Fit the delay model per origin; coefficients are null where the design is rank-deficient."""
    return fit_by_key(load_regression_sample(spark, source), DELAY_MODEL, ["origin"])


def regression_refresh_by_year(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add new years to the model history in `output` and return the cumulative fit for each year.

    Cross-products are persisted per year, so later runs only need the flights from new years.
    """
    history = ModelHistory(
        spark, output or make_scratch_path(spark, "history"), DELAY_MODEL, "year"
    )
    history.add(load_regression_sample(spark, source))
    return history.fits()


def regression_year_cross_validation(spark: SparkSession, source: str) -> DataFrame:
    """Run leave-one-year-out cross-validation, comparing the model with a mean-only baseline."""
    return cross_validate(load_regression_sample(spark, source), DELAY_MODEL, "year")


def late_arrival_logistic(
    spark: SparkSession, source: str, late_minutes: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Fit a logistic regression of late arrival on distance and weekday by maximum likelihood."""
    flights = COMPLETE_FLIGHTS_FILTER.apply(flight_records(spark, source))
    labeled_flights = flights.withColumn("late", F.col("arr_delay") >= late_minutes)
    fit = fit_logistic(labeled_flights, replace(DELAY_MODEL, response="late"))
    return _build_loss_df(spark, fit, "log_loss")


def robust_delay_regression(
    spark: SparkSession, source: str, threshold: float = 15.0
) -> DataFrame:
    """Fit the delay model on all complete flights, using Huber loss to downweight outliers."""
    flights = COMPLETE_FLIGHTS_FILTER.apply(flight_records(spark, source))
    return _build_loss_df(
        spark, fit_huber(flights, DELAY_MODEL, threshold), "mean_loss"
    )


def _build_loss_df(spark: SparkSession, fit: LossFit, loss: str) -> DataFrame:
    rows = [
        (name, coef, fit.n, fit.mean_loss)
        for name, coef in zip(DELAY_MODEL.names, fit.coefs)
    ]
    return create_local_df(spark, rows, f"{FIT_SCHEMA}, {loss} double")
