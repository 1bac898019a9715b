"""Jobs that fit arrival delay models by cyclic coordinate descent. Every sweep is logged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.flights import DELAY_MODEL
from tarmac.plans.fits import build_flight_design
from tarmac.plans.inputs import (
    DEFAULT_MODEL,
    raw_lines,
    parse_regression_sample,
    load_regression_sample,
    load_coefficients,
)
from tarmac.regression.descent import (
    StoppingCriteria,
    compute_coordinate_updates,
    run_coordinate_descent,
    run_checkpointed_descent,
)
from tarmac.regression.effects import fit_effects
from tarmac.regression.products import CrossProducts, compute_design_products
from tarmac.runtime import create_local_df, make_scratch_path
from tarmac.sources.folders import Folder

# Only a small fraction of the possible value combinations of these columns occur in the data.
_SCHEDULE = ("day_of_week", "unique_carrier", "origin", "dest")


def delay_regression_coordinate_descent(
    spark: SparkSession,
    source: str,
    tolerance: float = StoppingCriteria.tolerance,
    max_sweeps: int = StoppingCriteria.max_sweeps,
) -> DataFrame:
    """Fit the delay model on the raw lines by coordinate descent, scanning the data only once."""
    products = compute_design_products(
        parse_regression_sample(raw_lines(spark, source)), DELAY_MODEL
    )
    return descent_fit(spark, products, StoppingCriteria(tolerance, max_sweeps))


def descent_fit(
    spark: SparkSession,
    products: CrossProducts,
    rule: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Run coordinate descent from zero and return the final coefficients, converged or not."""
    *_, last_sweep = run_coordinate_descent(products, rule)
    return last_sweep.to_frame(spark, products.names)


def descent_trace(
    spark: SparkSession,
    source: str,
    tolerance: float = StoppingCriteria.tolerance,
    max_sweeps: int = StoppingCriteria.max_sweeps,
) -> DataFrame:
    """Return the coefficients and their L1 change after each sweep, to monitor convergence."""
    products = compute_design_products(
        load_regression_sample(spark, source), DELAY_MODEL
    )
    rows = [
        (sweep.number, name, coef, sweep.change)
        for sweep in run_coordinate_descent(
            products, StoppingCriteria(tolerance, max_sweeps)
        )
        for name, coef in zip(products.names, sweep.coefs)
    ]
    return create_local_df(
        spark, rows, "sweep int, term string, coef double, l1_change double"
    )


def partial_residual_products(
    spark: SparkSession, source: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute each term's optimal coefficient with the others fixed at a stored model's values."""
    products = compute_design_products(
        load_regression_sample(spark, source), DELAY_MODEL
    )
    updates = compute_coordinate_updates(
        products, load_coefficients(spark, source, model_name)
    )
    rows = [
        (name, numerator, sum_squares, numerator / sum_squares if sum_squares else None)
        for name, numerator, sum_squares in zip(products.names, *updates)
    ]
    schema = "term string, numerator double, sum_squares double, updated_coef double"
    return create_local_df(spark, rows, schema)


def descent_resume_to_convergence(
    spark: SparkSession,
    source: str,
    model_name: str = DEFAULT_MODEL,
    output: str | None = None,
    tolerance: float = StoppingCriteria.tolerance,
    max_sweeps: int = 500,
) -> DataFrame:
    """Warm-start descent from a stored model and run to convergence, checkpointing to `output`.

    Rerunning with the same `output` resumes from the last checkpointed sweep.
    """
    last_sweep = run_checkpointed_descent(
        Folder(spark, output or make_scratch_path(spark, "descent")),
        lambda: compute_design_products(
            load_regression_sample(spark, source), DELAY_MODEL
        ),
        load_coefficients(spark, source, model_name),
        StoppingCriteria(tolerance, max_sweeps),
    )
    return last_sweep.to_frame(spark, DELAY_MODEL.names)


def many_level_effects_descent(
    spark: SparkSession,
    source: str,
    categorical: Sequence[str] = (*_SCHEDULE, "tail_num"),
    tolerance: float = StoppingCriteria.tolerance,
    max_sweeps: int = StoppingCriteria.max_sweeps,
) -> DataFrame:
    """Estimate the effect of each weekday, carrier, airport and aircraft on arrival delay."""
    design = build_flight_design("arr_delay", ["distance"], categorical)
    schedule_cols = [name for name in categorical if name in _SCHEDULE]
    criteria = StoppingCriteria(tolerance, max_sweeps)
    return fit_effects(
        load_regression_sample(spark, source), design, criteria, bundles=[schedule_cols]
    )
