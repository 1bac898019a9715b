"""Jobs that score the regression sample with stored delay models."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.flights import DELAY_MODEL
from tarmac.operators.quantiles import continuous_quantiles
from tarmac.plans.inputs import (
    DEFAULT_MODEL,
    MODELS_TABLE,
    load_regression_sample,
    load_coefficients,
)
from tarmac.regression.least_squares import solve
from tarmac.regression.products import compute_design_products, build_pattern_summands
from tarmac.regression.scoring import compare_models, load_model, save_model, score
from tarmac.runtime import checkpoint, make_scratch_path
from tarmac.sources.tables import read_table


def linear_predictor(
    spark: SparkSession, source: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Score each flight with a stored model, returning its fitted delay and residual."""
    flights = load_regression_sample(spark, source).select(
        "unique_carrier", "flight_num", "day_of_week", "distance", "arr_delay"
    )
    return score(flights, DELAY_MODEL, load_coefficients(spark, source, model_name))


def candidate_model_errors(spark: SparkSession, source: str) -> DataFrame:
    """Compare all stored models by their bias, mean absolute error and root mean squared error."""
    models = read_table(spark, source, MODELS_TABLE)
    return compare_models(
        load_regression_sample(spark, source), DELAY_MODEL, models, "model_name"
    )


def residuals_by_route(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarize residuals per route to show delays not explained by distance and weekday.

    Fits the delay model, saves it to `output` and scores the flights with the saved model.
    A single scan counts each distinct row per route, and both fitting and scoring reuse the counts.
    """
    output = output or make_scratch_path(spark, "delay-model")
    route_keys = ["origin", "dest"]
    patterns = checkpoint(
        DELAY_MODEL.patterns(load_regression_sample(spark, source), route_keys)
    )
    products = compute_design_products(
        patterns, DELAY_MODEL, build_pattern_summands(DELAY_MODEL)
    )
    save_model(spark, DELAY_MODEL, solve(products), output)
    scored = score(patterns, DELAY_MODEL, load_model(spark, DELAY_MODEL, output))
    quantiles = {"median_residual": 0.5}
    route_stats = continuous_quantiles(
        scored, route_keys, "residual", quantiles, copies="copies"
    )
    return route_stats.withColumnRenamed("mean", "mean_residual")
