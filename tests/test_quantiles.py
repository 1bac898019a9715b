"""Test exact quantiles against NumPy, and approximate quantiles against rank error bounds."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.flights import ROUTE_MONTH_KEY
from tarmac.operators.quantiles import (
    Quantile,
    approximate_quantiles,
    continuous_quantiles,
    exact_quantiles,
)
from tarmac.plans import delays, features
from tarmac.runtime import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import read_rows

QUANTILE_PROBABILITIES = {
    "lowest": 0.0,
    "tenth": 0.1,
    "median": 0.5,
    "upper": 0.99,
    "highest": 1.0,
}


def filter_finite(values) -> list:
    return [value for value in values if value is not None and math.isfinite(value)]


def compute_reference_quantiles(values) -> list:
    if not filter_finite(values):
        return [None] * len(QUANTILE_PROBABILITIES)
    return np.quantile(
        np.array(filter_finite(values), float), list(QUANTILE_PROBABILITIES.values())
    ).tolist()


def create_grouped_df(spark, groups: dict, data_type: str):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_local_df(spark, rows, f"key string, x {data_type}").repartition(5)


def assert_rank_within(
    values, estimate: float | None, q: float, rank_error: float
) -> None:
    if not values:
        assert estimate is None
        return
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= q + rank_error
    assert (values > estimate).mean() <= 1 - q + rank_error


@pytest.fixture(scope="module")
def awkward_groups() -> dict:
    rng = np.random.default_rng(0)
    return {
        "normal": rng.normal(size=20_001).tolist(),
        "narrow": (1e9 + rng.random(5000) * 1e-3).tolist(),
        "every scale": (rng.normal(size=3000) * np.logspace(-300, 300, 3000)).tolist(),
        "one hot value": [*[2.5] * 4000, *rng.normal(2.5, 1e-9, 4000).tolist()],
        "two values": [0.0, 1.0] * 500,
        "zeros": [0.0, -0.0, 5e-324, -5e-324],
        "single": [7.0, None, math.inf],
        None: [None, math.nan],
    }


@settings(max_examples=8, deadline=None, database=None)
@given(
    groups=st.dictionaries(
        st.sampled_from([None, "", "a", "A", "a "]),
        st.lists(
            st.none() | st.integers(-3, 3) | st.integers(-(2**31), 2**31 - 1),
            min_size=1,
        ),
    )
)
def test_exact_quantiles_match_numpy_for_integers(spark, groups):
    quantile_specs = {
        name: Quantile("x", q) for name, q in QUANTILE_PROBABILITIES.items()
    }
    expected = [
        (
            key,
            len(values),
            len(filter_finite(values)),
            *compute_reference_quantiles(values),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(
            create_grouped_df(spark, groups, "int"), ["key"], quantile_specs
        ),
        expected,
    )


def test_exact_quantiles_ignore_nulls_per_column(spark):
    df = create_local_df(spark, [(10, 5), (21, None), (None, 8)], "a int, b int")
    actual_df = exact_quantiles(
        df, [], {"median_a": Quantile("a"), "median_b": Quantile("b")}
    )
    assert collect_rows(actual_df) == [(3, 2, 2, 15.5, 6.5)]


@pytest.mark.parametrize("max_sorted", [1, 50, 100_000])
def test_continuous_quantiles_are_exact_regardless_of_pass_count(
    spark, awkward_groups, max_sorted
):
    df = create_grouped_df(spark, awkward_groups, "double")
    actual = collect_rows(
        continuous_quantiles(df, ["key"], "x", QUANTILE_PROBABILITIES, max_sorted).drop(
            "mean"
        )
    )
    assert len(actual) == len(awkward_groups)
    for key, n, *quantiles in actual:
        assert n == len(filter_finite(awkward_groups[key]))
        expected = np.array(compute_reference_quantiles(awkward_groups[key]), float)
        np.testing.assert_allclose(np.array(quantiles, float), expected, rtol=1e-14)


def test_exact_quantiles_reject_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(1), [], {"p50": Quantile("id", 50)})


@pytest.mark.parametrize("rank_error", [0.01, 0.001])
@pytest.mark.parametrize("salts", [1, 7])
def test_sketches_merged_across_partitions_stay_within_rank_error(
    spark, awkward_groups, rank_error, salts
):
    groups = {key: filter_finite(values) for key, values in awkward_groups.items()}
    quantile_specs = {
        name: Quantile("x", q) for name, q in QUANTILE_PROBABILITIES.items()
    }
    groups_with_nulls = {key: [*values, None] for key, values in groups.items()}
    df = create_grouped_df(spark, groups_with_nulls, "double").repartitionByRange(
        30, "x"
    )
    actual = collect_rows(
        approximate_quantiles(df, ["key"], quantile_specs, rank_error, salts)
    )
    assert len(actual) == len(groups)
    for key, n, *estimates in actual:
        assert n == len(groups[key])
        for q, estimate in zip(QUANTILE_PROBABILITIES.values(), estimates):
            assert_rank_within(groups[key], estimate, q, rank_error)


@pytest.mark.parametrize("tasks", [1, 8, 50])
def test_sketches_stay_within_rank_error_across_group_sizes(spark, tasks):
    values_df = spark.range(1, 1500).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS x"
    )
    repartitioned_df = values_df.repartition(tasks, "size", "x")
    medians_df = approximate_quantiles(
        repartitioned_df, ["size"], {"median": Quantile("x")}, 0.01
    )
    for size, _, median in collect_rows(medians_df):
        assert_rank_within(range(size), median, 0.5, 0.01)


def test_approximate_route_medians(spark, tables):
    records_by_route_month = defaultdict(list)
    for record in read_rows(tables, "flight_records"):
        records_by_route_month[tuple(record[name] for name in ROUTE_MONTH_KEY)].append(
            record
        )
    actual = delays.approx_route_medians(spark, tables).collect()
    assert len(actual) == len(records_by_route_month)
    for row in actual:
        for delay_type in ("arr", "dep"):
            values = filter_finite(
                record[f"{delay_type}_delay"]
                for record in records_by_route_month[row[:4]]
            )
            assert row[f"n_{delay_type}"] == len(values)
            assert_rank_within(values, row[f"median_{delay_type}"], 0.5, 0.01)


def test_approximate_feature_quantiles(spark, tables):
    values_by_position = defaultdict(list)
    for observation in read_rows(tables, "delay_features"):
        for position, value in enumerate(observation["features"] or []):
            values_by_position[position] += filter_finite([value])
    actual = sorted(collect_rows(features.approx_feature_quantiles(spark, tables)))
    positions = [
        position
        for position in sorted(values_by_position)
        if values_by_position[position]
    ]
    assert [row[:2] for row in actual] == list(product(positions, (1, 25, 50, 75, 99)))
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for position, percentile, n, estimate in actual:
        assert n == len(values_by_position[position])
        assert_rank_within(
            values_by_position[position], estimate, percentile / 100, 0.001
        )
