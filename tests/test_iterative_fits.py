"""Test coordinate descent against a row-level reference, and other fits for optimality."""

import logging

import numpy as np
import pytest

from tarmac.plans import descents, features, fits
from tarmac.plans.inputs import load_regression_sample
from tarmac.regression.descent import StoppingCriteria, run_block_descent
from tarmac.regression.effects import fit_effects
from tarmac.regression.least_squares import NonUniqueSolutionError
from tarmac.regression.vectors import VectorDesign
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.interrupting import stopped_before_publishing
from tests.made_up import make_noiseless_flights, make_flight

FACTORS = ["day_of_week", "unique_carrier", "origin", "dest", "tail_num"]


def fit_effects_by_brute_force(
    source: str, factors: list[str], **stopping_criteria
) -> list[tuple]:
    records = brute_force.sample(source)
    terms = brute_force.build_design_columns(records, ["distance"], factors)
    delays = brute_force.column(records, "arr_delay")
    coefs, sweeps = brute_force.run_reference_descent(
        list(terms.values()), delays, **stopping_criteria
    )
    return [(*term, coef, sweeps) for term, coef in zip(terms, coefs)]


def test_squared_error_is_non_increasing_across_sweeps(spark, odd_tables):
    x, y = brute_force.build_delay_matrix(brute_force.sample(odd_tables))
    trace = np.reshape(
        collect_rows(descents.descent_trace(spark, odd_tables).select("coef")), (-1, 8)
    )
    assert len(trace) == 11
    assert (np.diff(((y - trace @ x.T) ** 2).sum(axis=1)) <= 0).all()
    assert trace[-1] == pytest.approx(brute_force.run_reference_descent(x.T, y)[0])


def test_every_sweep_is_logged(spark, odd_tables, caplog):
    with caplog.at_level(logging.INFO, "tarmac"):
        descents.delay_regression_coordinate_descent(spark, odd_tables, max_sweeps=2)
    assert [message.split(" changed")[0] for message in caplog.messages] == [
        "sweep 1",
        "sweep 2",
    ]


def test_descent_converges_to_least_squares(spark, odd_tables):
    descent_df = descents.delay_regression_coordinate_descent(
        spark, odd_tables, 1e-11, 5000
    )
    least_squares_df = fits.delay_regression_least_squares(spark, odd_tables)
    assert descent_df.first().converged
    assert_same_rows(
        descent_df.select("term", "coef"), least_squares_df.select("term", "coef")
    )


def test_all_zero_term_fails_descent_but_not_partial_residual_products(spark, tmp_path):
    records = [
        record for record in make_noiseless_flights() if record["day_of_week"] != 4
    ]
    source = made_up.write_tables(tmp_path, flight_records=records, delay_models=[])
    with pytest.raises(NonUniqueSolutionError, match="day_4 is zero in every row"):
        descents.descent_trace(spark, source)
    assert ("day_4", 0.0, 0.0, None) in collect_rows(
        descents.partial_residual_products(spark, source)
    )


@pytest.mark.parametrize("stop_at", ["products*", "sweep-*10.json", "sweep-*30.json"])
def test_resumed_descent_matches_uninterrupted_run(
    spark, odd_tables, tmp_path, stop_at
):
    uninterrupted_df = descents.descent_resume_to_convergence(spark, odd_tables)
    with stopped_before_publishing(stop_at):
        descents.descent_resume_to_convergence(spark, odd_tables, output=str(tmp_path))
    for _ in range(2):
        resumed_df = descents.descent_resume_to_convergence(
            spark, odd_tables, output=str(tmp_path)
        )
        assert_same_rows(resumed_df, uninterrupted_df, tolerance=0)


def test_resume_rejects_checkpoint_from_different_model(spark, odd_tables, tmp_path):
    descents.descent_resume_to_convergence(spark, odd_tables, "baseline", str(tmp_path))
    with pytest.raises(ValueError, match="from other coefficients"):
        descents.descent_resume_to_convergence(
            spark, odd_tables, "Baseline", str(tmp_path)
        )


def test_block_descent_matches_reference_on_wide_vectors(spark, odd_tables):
    df = spark.read.parquet(f"{odd_tables}/delay_features.parquet")
    design = VectorDesign("arr_delay", "features", 48)
    last_sweep = run_block_descent(
        df, design, StoppingCriteria(max_sweeps=3), block_size=20
    )[-1]
    x, y = brute_force.read_feature_matrix(odd_tables)
    assert last_sweep.coefs == pytest.approx(
        brute_force.run_reference_descent(x.T, y, max_sweeps=3)[0], abs=1e-9
    )


def test_high_cardinality_effects_match_reference(spark, tables):
    actual_df = descents.many_level_effects_descent(spark, tables)
    assert_same_rows(actual_df, fit_effects_by_brute_force(tables, FACTORS))


@pytest.mark.parametrize(
    "factors", [["tail_num"], ["tail_num", "year", "origin"], ["air_time"]]
)
def test_effects_with_custom_factors_stop_early_on_convergence(
    spark, odd_tables, factors
):
    actual_df = descents.many_level_effects_descent(
        spark, odd_tables, factors, tolerance=60
    )
    expected = fit_effects_by_brute_force(odd_tables, factors, tolerance=60)
    assert expected[0][-1] < 11
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("max_narrow", [1000, 0])
def test_effects_match_reference_with_distributed_products_or_terms(
    spark, odd_tables, max_narrow
):
    factors = ["origin", "tail_num", "dest"]
    design = fits.build_flight_design("arr_delay", ["distance"], factors)
    sample_df = load_regression_sample(spark, odd_tables)
    stopping_criteria = StoppingCriteria(max_sweeps=2)
    actual_df = fit_effects(
        sample_df, design, stopping_criteria, max_fetched=0, max_narrow=max_narrow
    )
    assert_same_rows(
        actual_df, fit_effects_by_brute_force(odd_tables, factors, max_sweeps=2)
    )


def test_factors_with_at_most_one_level_have_no_effects(spark, tmp_path):
    source = made_up.write_tables(tmp_path, flight_records=make_noiseless_flights()[:4])
    actual_df = descents.many_level_effects_descent(spark, source, max_sweeps=2)
    assert_same_rows(
        actual_df, fit_effects_by_brute_force(source, FACTORS, max_sweeps=2)
    )


@pytest.mark.parametrize("records", [[], [make_flight(distance=0)]])
def test_effects_reject_empty_input_or_all_zero_distances(spark, tmp_path, records):
    source = made_up.write_tables(tmp_path, flight_records=records)
    with pytest.raises(NonUniqueSolutionError):
        descents.many_level_effects_descent(spark, source)


def assert_lasso_is_optimal(lasso_path: list, x: np.ndarray, y: np.ndarray) -> None:
    stddevs = x.std(axis=0) * (np.ptp(x, axis=0) > 0)
    assert {row.penalty for row in lasso_path} == {4, 1, 0.25}
    for penalty in (4, 1, 0.25):
        rows = [row for row in lasso_path if row.penalty == penalty]
        coefs = np.array([row.coef for row in rows])
        residuals = y - x @ coefs
        objective = np.mean(residuals**2) / 2 + penalty * np.abs(coefs) @ stddevs
        assert [row.objective for row in rows] == pytest.approx([objective] * len(rows))
        assert residuals.mean() == pytest.approx(0, abs=1e-8)
        assert not coefs[1:][stddevs[1:] == 0].any()
        for values, coef, stddev in zip(
            x.T[stddevs > 0], coefs[stddevs > 0], stddevs[stddevs > 0]
        ):
            negative_gradient = np.mean((values - values.mean()) / stddev * residuals)
            assert negative_gradient == pytest.approx(
                penalty * np.sign(coef), abs=1e-7 + penalty * (coef == 0)
            )


def test_lasso_minimizes_objective(spark, tables):
    lasso_path = features.wide_lasso_path(spark, tables).collect()
    assert_lasso_is_optimal(lasso_path, *brute_force.read_feature_matrix(tables))


@pytest.mark.parametrize("n_rows", [1, 4, 300])
def test_lasso_handles_constant_collinear_and_nearly_collinear_predictors(
    spark, tmp_path, n_rows
):
    rows = [
        {
            "features": [a, 0.1, -2 * a, a + 1e-4 * b, b, c, b + c],
            "arr_delay": 30 * a + 9 * b + c,
        }
        for a, b, c in np.random.default_rng(1).normal(size=(n_rows, 3)).tolist()
    ]
    source = made_up.write_tables(tmp_path, delay_features=rows)
    lasso_path = features.wide_lasso_path(spark, source, width=7).collect()
    assert_lasso_is_optimal(
        lasso_path, *brute_force.read_feature_matrix(source, width=7)
    )


def assert_logistic_is_optimal(fit: list, records: list[dict]) -> None:
    x, delays = brute_force.build_delay_matrix(records)
    is_late = delays >= 15
    probability = 1 / (1 + np.exp(-x @ [row.coef for row in fit]))
    assert x.T @ (is_late - probability) / len(x) == pytest.approx(
        np.zeros(8), abs=1e-10
    )
    log_loss = -np.log(np.where(is_late, probability, 1 - probability)).mean()
    assert fit[0][2:] == pytest.approx((len(x), log_loss), rel=1e-12)


def test_logistic_fit_converges_to_zero_gradient(spark, tables):
    fit = fits.late_arrival_logistic(spark, tables).collect()
    assert_logistic_is_optimal(fit, brute_force.read_complete_flights(tables))


def test_logistic_fit_does_not_treat_distance_outlier_as_separation(spark, tmp_path):
    late_flights = [
        {**record, "arr_delay": 20}
        for record in make_noiseless_flights()
        if record["distance"] > 500
    ]
    records = [
        *make_noiseless_flights(),
        *late_flights,
        make_flight(distance=2**31 - 1, arr_delay=20),
    ]
    source = made_up.write_tables(tmp_path, flight_records=records)
    assert_logistic_is_optimal(
        fits.late_arrival_logistic(spark, source).collect(), records
    )


@pytest.mark.parametrize(
    "is_late",
    [
        lambda record: False,
        lambda record: record["distance"] > 1000,
        lambda record: record["distance"] in (500, 2000) and record["day_of_week"] != 3,
    ],
    ids=["never late", "late beyond a distance", "never late on one weekday"],
)
def test_logistic_fit_rejects_separable_outcomes(spark, tmp_path, is_late):
    records = [
        {**record, "arr_delay": 20 * is_late(record)}
        for record in make_noiseless_flights()
    ]
    with pytest.raises(NonUniqueSolutionError, match="no finite maximum"):
        fits.late_arrival_logistic(
            spark, made_up.write_tables(tmp_path, flight_records=records)
        )


def assert_huber_is_optimal(fit: list, records: list[dict]) -> None:
    day_indicators = brute_force.column(records, "day_of_week")[:, None] == np.arange(
        2, 8
    )
    x = np.c_[
        np.ones(len(records)),
        brute_force.column(records, "distance") / 1000,
        day_indicators,
    ]
    residuals = brute_force.column(records, "arr_delay") - x @ [row.coef for row in fit]
    abs_residuals = np.abs(residuals)
    loss = np.where(
        abs_residuals <= 15, abs_residuals**2 / 2, 15 * (abs_residuals - 7.5)
    ).mean()
    assert (np.abs(x.T @ residuals.clip(-15, 15)) <= 1e-6 * np.abs(x).sum(axis=0)).all()
    assert fit[0][2:] == pytest.approx((len(x), loss), rel=1e-9, abs=1e-9)


def test_robust_fit_converges_to_zero_gradient(spark, tables):
    fit = fits.robust_delay_regression(spark, tables).collect()
    assert_huber_is_optimal(fit, brute_force.read_complete_flights(tables))


@pytest.mark.parametrize(
    "records",
    [
        [
            *make_noiseless_flights(),
            make_flight(arr_delay=1400),
            make_flight(day_of_week=5, arr_delay=-1400),
        ],
        [make_flight(arr_delay=delay) for delay in (-1400, 0, 900, 1400)],
        [make_flight(day_of_week=3, arr_delay=7)],
        [
            *make_noiseless_flights(),
            make_flight(distance=2**31 - 1, arr_delay=900),
            make_flight(distance=-(2**31)),
        ],
    ],
    ids=["two outliers", "only outliers", "one flight", "absurd distances"],
)
def test_robust_fit_is_optimal_on_small_datasets(spark, tmp_path, records):
    source = made_up.write_tables(tmp_path, flight_records=records)
    assert_huber_is_optimal(
        fits.robust_delay_regression(spark, source).collect(), records
    )
