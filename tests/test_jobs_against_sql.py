"""Test every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest

from tarmac.plans import (
    archives,
    archives_sql,
    audits,
    audits_sql,
    delays,
    delays_sql,
    descents,
    descents_sql,
    extracts,
    extracts_sql,
    features,
    features_sql,
    fits,
    fits_sql,
    full_run,
    full_run_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    user_functions,
    user_functions_sql,
    views,
    views_sql,
    workflows,
    workflows_sql,
)
from tarmac.regression.least_squares import NonUniqueSolutionError
from tests.comparing import assert_matches_sql, collect_rows

# These jobs produce a result for any input.
ALWAYS_DEFINED_QUERIES = {
    summaries.origin_flight_counts: summaries_sql.ORIGIN_FLIGHT_COUNTS,
    summaries.origin_delay_totals: summaries_sql.ORIGIN_DELAY_TOTALS,
    summaries.route_month_median_delays: summaries_sql.ROUTE_MONTH_MEDIAN_DELAYS,
    summaries.text_folder_scan: summaries_sql.TEXT_FOLDER_SCAN,
    extracts.origin_subset_to_text: extracts_sql.ORIGIN_SUBSET,
    extracts.origin_subset_to_single_file: extracts_sql.ORIGIN_SUBSET_IN_SINGLE_FILE,
    extracts.export_records_as_text: extracts_sql.EXPORTED_LINES,
    extracts.project_fields: extracts_sql.PROJECTED_FIELDS,
    extracts.replace_missing_tokens: extracts_sql.LINES_WITH_SENTINEL,
    extracts.screened_sample: extracts_sql.SCREENED_SAMPLE,
    extracts.fill_sentinel: extracts_sql.RECORDS_WITH_SENTINEL,
    extracts.fill_delays_with_flags: extracts_sql.DELAYS_WITH_FLAGS,
    archives.text_to_parquet_archive: archives_sql.SENTINEL_ARCHIVE,
    archives.typed_ingest_with_quarantine: archives_sql.TYPED_LINES,
    archives.strict_file_validation: archives_sql.FILE_VALIDATION,
    archives.archive_append_new_files: archives_sql.ARCHIVE_CONTENTS,
    archives.archive_upsert_reports: archives_sql.REVISED_ARCHIVE,
    archives.split_archive_by_origin: archives_sql.ORIGIN_SUBFOLDERS,
    audits.malformed_line_reasons: audits_sql.MALFORMED_LINE_REASONS,
    audits.archive_count_reconcile: audits_sql.ARCHIVE_COUNT_RECONCILE,
    audits.screen_attrition_counts: audits_sql.SCREEN_ATTRITION_COUNTS,
    audits.missing_values_by_year: audits_sql.MISSING_VALUES_BY_YEAR,
    views.sql_origin_subset: views_sql.AIRPORT_DEPARTURES,
    views.sql_delay_by_weekday_hour: views_sql.DELAY_BY_WEEKDAY_HOUR,
    delays.carrier_year_punctuality: delays_sql.CARRIER_YEAR_PUNCTUALITY,
    delays.origin_delay_quantiles: delays_sql.ORIGIN_DELAY_QUANTILES,
    delays.worst_routes_by_median: delays_sql.WORST_ROUTES_BY_MEDIAN,
    delays.excess_over_route_median: delays_sql.EXCESS_OVER_ROUTE_MEDIAN,
    delays.group_delay_values: delays_sql.GROUP_DELAY_VALUES,
    delays.group_delay_pages: delays_sql.GROUP_DELAY_PAGES,
    delays.aircraft_knock_on_delays: delays_sql.KNOCK_ON_DELAYS,
    workflows.convert_reopen_analyse: workflows_sql.PUNCTUALITY_OF_CONVERTED_LINES,
    user_functions.user_row_function: user_functions_sql.DEPARTURE_MINUTES,
    user_functions.user_row_predicate: user_functions_sql.CONTRADICTED_WEEKDAYS,
    user_functions.user_keyed_reduce: user_functions_sql.DELAY_SUMMARIES,
    user_functions.user_group_function: user_functions_sql.MEDIAN_ABSOLUTE_DEVIATIONS,
    user_functions.user_batch_function: user_functions_sql.DELAY_MINUTES_BY_CAUSE,
    user_functions.user_group_measures: user_functions_sql.MEDIAN_DELAYS_AND_GAINS,
    user_functions.user_line_map_reduce: user_functions_sql.AIRPORT_TRAFFIC,
    features.vector_sum: features_sql.VECTOR_SUM,
    features.feature_medians: features_sql.FEATURE_MEDIANS,
    fits.design_matrix: fits_sql.DESIGN_MATRIX,
    fits.regression_per_origin: fits_sql.REGRESSION_PER_ORIGIN,
    fits.regression_refresh_by_year: fits_sql.FITS_THROUGH_YEAR,
    fits.regression_year_cross_validation: fits_sql.YEAR_CROSS_VALIDATION,
    scores.linear_predictor: scores_sql.LINEAR_PREDICTOR,
    scores.candidate_model_errors: scores_sql.CANDIDATE_MODEL_ERRORS,
    streams.stream_origin_totals: summaries_sql.ORIGIN_DELAY_TOTALS,
    streams.stream_origin_subset: extracts_sql.ORIGIN_SUBSET,
    streams.stream_ingest_to_parquet: archives_sql.TYPED_LINES,
    streams.stream_route_medians: streams_sql.ROUTE_MEDIANS,
    streams.stream_score_reports: streams_sql.REPORT_SCORES,
    streams.stream_daily_origin_delays: streams_sql.DAILY_ORIGIN_DELAYS,
}

# These jobs return one row per term or pair of terms, with zeros or nulls for empty input.
CROSS_PRODUCT_QUERIES = {
    fits.cross_products: fits_sql.CROSS_PRODUCTS,
    features.wide_cross_products: features_sql.WIDE_CROSS_PRODUCTS,
    descents.partial_residual_products: descents_sql.PARTIAL_RESIDUAL_PRODUCTS,
    streams.stream_regression: fits_sql.FIT_ON_RECORDS,
}

# These jobs raise an error if the fit has no unique solution.
FIT_QUERIES = {
    fits.delay_regression_least_squares: fits_sql.FIT_ON_LINES,
    fits.regression_inference: fits_sql.REGRESSION_INFERENCE,
    descents.delay_regression_coordinate_descent: descents_sql.DESCENT_ON_LINES,
    descents.descent_trace: descents_sql.DESCENT_TRACE,
    descents.descent_resume_to_convergence: descents_sql.DESCENT_TO_CONVERGENCE,
    features.wide_regression_descent: features_sql.WIDE_REGRESSION_DESCENT,
    scores.residuals_by_route: scores_sql.RESIDUALS_BY_ROUTE,
    full_run.full_analysis_run: full_run_sql.RESULT_ROW_COUNTS,
    workflows.load_correct_and_fit: workflows_sql.FIT_ON_CORRECTED_LINES,
}

REFERENCE_QUERIES = ALWAYS_DEFINED_QUERIES | CROSS_PRODUCT_QUERIES | FIT_QUERIES


@pytest.fixture(scope="module")
def result_of(spark):
    """Yield a function that returns a job's result for a data directory.

    To save time, all jobs for that directory run concurrently.
    """

    def run_job(job, source: str) -> pa.Table:
        return job(spark.newSession(), source).toArrow()

    @cache
    def submit_all_jobs(source: str) -> dict:
        return {job: pool.submit(run_job, job, source) for job in REFERENCE_QUERIES}

    pool = ThreadPoolExecutor(6)
    yield lambda job, source: submit_all_jobs(source)[job].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(result_of, tables, job):
    assert_matches_sql(result_of(job, tables), tables, REFERENCE_QUERIES[job])


@pytest.mark.parametrize("job", ALWAYS_DEFINED_QUERIES)
def test_job_handles_empty_tables(result_of, empty_tables, job):
    assert_matches_sql(
        result_of(job, empty_tables), empty_tables, REFERENCE_QUERIES[job]
    )


@pytest.mark.parametrize("job", CROSS_PRODUCT_QUERIES)
def test_cross_product_job_returns_zeros_or_nulls_for_empty_tables(
    result_of, empty_tables, job
):
    assert {row[-1] for row in collect_rows(result_of(job, empty_tables))} in (
        {0},
        {None},
    )


@pytest.mark.parametrize("job", FIT_QUERIES)
def test_fit_rejects_empty_tables(result_of, empty_tables, job):
    with pytest.raises(NonUniqueSolutionError):
        result_of(job, empty_tables)
