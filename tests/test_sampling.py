"""Test the distribution of random draws and samples, and their independence from partitioning."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.sampling import (
    estimate_proportion,
    sample_rows,
    with_uniform_draws,
)
from tarmac.plans import samples
from tarmac.plans.inputs_sql import FLIGHT_LINES, SPLIT_LINES, integer_field_sql
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import line, make_numbered_lines


def assert_independent_and_uniform(x: np.ndarray, y: np.ndarray) -> None:
    bin_edges = np.linspace(0, 1, 101)
    joint_cdf = np.histogram2d(x, y, [bin_edges, bin_edges])[0].cumsum(0).cumsum(
        1
    ) / len(x)
    assert np.abs(
        joint_cdf - np.outer(bin_edges[1:], bin_edges[1:])
    ).max() <= 3 / math.sqrt(len(x))


def test_draws_are_uniform_and_independent_across_columns_rows_and_seeds(spark, tables):
    ids, u1, u2 = np.array(sorted(collect_rows(samples.seeded_draws(spark, tables)))).T
    _, reseeded_u1 = np.array(
        sorted(collect_rows(samples.seeded_draws(spark, tables, seed=1, n_draws=1)))
    ).T
    lines = made_up.read_rows(tables, "flight_lines")
    assert ids.tolist() == sorted(row["line_id"] for row in lines)
    assert 0 <= min(*u1, *u2) and max(*u1, *u2) < 1
    for pair in [(u1, u2), (u1[1:], u1[:-1]), (u1, reseeded_u1), (u2, reseeded_u1)]:
        assert_independent_and_uniform(*pair)


def test_monte_carlo_estimate_approximates_pi(spark):
    points_df = with_uniform_draws(spark.range(400_000), ["id"], seed=3, n_draws=2)
    area = (
        estimate_proportion(points_df, F.hypot("u1", "u2") < 1, scale=4)
        .first()
        .estimate
    )
    assert area == pytest.approx(math.pi, abs=0.01)


@pytest.mark.parametrize(
    "job",
    [samples.seeded_draws, samples.sampled_share_estimate, samples.sample_per_origin],
)
def test_result_is_independent_of_row_order_and_partitioning(
    spark, odd_tables, tmp_path, job
):
    lines = made_up.read_rows(odd_tables, "flight_lines")[::-1]
    for batch in (lines[:5], lines[5:]):
        reordered_source = made_up.write_tables(tmp_path, flight_lines=batch)
    assert_same_rows(job(spark, reordered_source), job(spark, odd_tables), tolerance=0)


def test_share_estimate_is_close_to_population_proportion(spark, tables):
    delay_sql = integer_field_sql("arr_delay")
    query = f"SELECT count({delay_sql}), 100 * avg(CAST({delay_sql} >= 15 AS INT)) FROM {SPLIT_LINES}"
    [(population_size, expected_pct)] = collect_rows(run_sql(tables, query))
    [(n_drawn, n_hits, estimate)] = collect_rows(
        samples.sampled_share_estimate(spark, tables)
    )
    assert abs(n_drawn - population_size / 10) <= 1.5 * math.sqrt(population_size)
    assert estimate == 100 * n_hits / n_drawn
    assert abs(estimate - expected_pct) <= 200 / math.sqrt(n_drawn)


def test_population_includes_all_lines_with_arrival_delay(spark, tmp_path):
    lines = [
        line(arr_delay=15),
        line(arr_delay=-2, year="Year"),
        line(arr_delay=None),
        "",
    ]
    source = made_up.write_tables(
        tmp_path, flight_lines=make_numbered_lines({"a.csv": lines})
    )
    early_share_df = samples.sampled_share_estimate(
        spark, source, chance=1, test="arr_delay < 0", scale=1
    )
    assert collect_rows(early_share_df) == [(2, 1, 0.5)]
    assert collect_rows(samples.sampled_share_estimate(spark, source, chance=0)) == [
        (0, 0, None)
    ]


def test_smaller_sample_is_subset_of_larger_sample(spark):
    small, large = (
        set(collect_rows(sample_rows(spark.range(2000), ["id"], p, 0)))
        for p in (0.1, 0.3)
    )
    assert set() < small < large
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_rows(spark.range(1), ["id"], 10, 0)


def test_sample_per_origin_returns_fixed_size_stratified_sample(spark, tables):
    query = f"SELECT line_id, f[17] AS origin, line FROM {FLIGHT_LINES} WHERE origin NOT NULL"
    candidates = defaultdict(set)
    sampled = defaultdict(list)
    for row in collect_rows(run_sql(tables, query)):
        candidates[row[1]].add(row)
    for row in collect_rows(samples.sample_per_origin(spark, tables)):
        sampled[row[1]].append(row)

    is_below_median = []
    assert sampled.keys() == candidates.keys()
    for origin, rows in candidates.items():
        assert (
            len(sampled[origin])
            == len(rows.intersection(sampled[origin]))
            == min(len(rows), 20)
        )
        if len(rows) > 20:
            median_id = np.median([row[0] for row in rows])
            is_below_median += [row[0] < median_id for row in sampled[origin]]
    assert abs(np.mean(is_below_median) - 0.5) <= 0.03 + 2.5 / math.sqrt(
        len(is_below_median)
    )
