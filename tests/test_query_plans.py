"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from tarmac.flights import DELAY_COLUMNS, QUOTED_LAYOUT
from tarmac.plans import (
    archives,
    audits,
    delays,
    extracts,
    features,
    fits,
    samples,
    scores,
    summaries,
    user_functions,
    views,
)
from tarmac.plans.inputs import load_numbered_lines
from tarmac.sources.ingest import parse_with_quarantine
from tests.comparing import counting_scans, get_query_plan, settings

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_JIT_METHOD_BYTES = 8000

EXPECTED_SHUFFLE_COUNTS = {
    extracts.project_fields: 0,
    extracts.replace_missing_tokens: 0,
    extracts.screened_sample: 0,
    extracts.fill_sentinel: 0,
    extracts.fill_delays_with_flags: 0,
    fits.design_matrix: 0,
    scores.linear_predictor: 0,
    samples.seeded_draws: 0,
    samples.sampled_share_estimate: 1,
    samples.sample_per_origin: 1,
    summaries.origin_delay_totals: 1,
    audits.screen_attrition_counts: 1,
    audits.missing_values_by_year: 1,
    delays.carrier_year_punctuality: 1,
    delays.approx_route_medians: 2,
    features.vector_sum: 1,
    features.approx_feature_quantiles: 2,
    delays.origin_delay_quantiles: 2,
    delays.group_delay_values: 2,
    views.sql_delay_by_weekday_hour: 2,
    delays.worst_routes_by_median: 3,
}


@pytest.fixture(autouse=True)
def fixed_plans(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        yield


def get_max_method_size(df) -> int:
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(r"(\w+):", re.search("ReadSchema: (.*)", get_query_plan(df))[1])
    )


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS)
def test_job_is_jit_compilable_with_expected_shuffle_count(spark, odd_tables, job):
    result_df = job(spark, odd_tables)
    plan = get_query_plan(result_df, "simple")
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[job]
    assert not re.search("Python|Arrow|Pandas|Join|Cartesian", plan)
    assert get_max_method_size(result_df) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "job",
    [
        scores.residuals_by_route,
        scores.candidate_model_errors,
        fits.regression_year_cross_validation,
    ],
)
def test_fitting_and_scoring_share_one_scan(spark, odd_tables, job):
    with counting_scans(spark, "flight_records") as scans:
        job(spark, odd_tables).collect()
    assert len(scans) == 1


def test_model_comparison_is_jit_compilable(spark, odd_tables):
    errors_df = scores.candidate_model_errors(spark, odd_tables)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_query_plan(errors_df, "simple")
    )
    assert get_max_method_size(errors_df) < MAX_JIT_METHOD_BYTES


def test_typed_ingest_is_jit_compilable_and_parses_csv_once(spark, odd_tables):
    lines_df = load_numbered_lines(spark, odd_tables)
    records_df, _ = archives.parse_sentinel_records(lines_df)
    for parsed_df in (
        parse_with_quarantine(lines_df, QUOTED_LAYOUT),
        records_df,
        records_df.where("origin = 'SFO'"),
    ):
        assert get_max_method_size(parsed_df) < MAX_JIT_METHOD_BYTES
        assert get_query_plan(parsed_df).count("from_csv") == 1


def test_screened_sample_validates_each_field_once(spark, odd_tables):
    assert (
        get_query_plan(extracts.screened_sample(spark, odd_tables)).count("RLIKE") == 3
    )


def test_multiple_percentiles_share_one_sketch(spark, odd_tables):
    plan = get_query_plan(
        features.approx_feature_quantiles(spark, odd_tables), "simple"
    )
    assert plan.count("partial_kll_sketch_agg") == 1


def test_sql_query_pushes_down_origin_filter_and_prunes_columns(spark, odd_tables):
    result_df = views.sql_delay_by_weekday_hour(spark, odd_tables, "QZX")
    assert "EqualTo(origin,QZX)" in get_query_plan(result_df)
    assert get_scanned_columns(result_df) == {
        "origin",
        "day_of_week",
        "crs_dep_time",
        *DELAY_COLUMNS,
    }


def test_regression_pushes_down_delay_filter_and_prunes_columns(spark, odd_tables):
    result_df = fits.regression_per_origin(spark, odd_tables)
    assert "GreaterThan(arr_delay,-30), LessThan(arr_delay,720)" in get_query_plan(
        result_df
    )
    assert get_scanned_columns(result_df) == {
        "origin",
        "day_of_week",
        "distance",
        "arr_delay",
    }


def test_sample_per_origin_applies_partial_limit_before_shuffle(spark, odd_tables):
    plan = get_query_plan(samples.sample_per_origin(spark, odd_tables), "simple")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 20, Partial", plan)


@pytest.mark.parametrize(
    "job", [user_functions.user_row_predicate, user_functions.user_group_function]
)
def test_python_udf_is_evaluated_in_single_plan_node(spark, odd_tables, job):
    assert (
        get_query_plan(job(spark, odd_tables), "simple").count("ArrowEvalPython") == 1
    )
