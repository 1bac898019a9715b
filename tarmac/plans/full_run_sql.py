"""DuckDB SQL for the row counts of the full analysis results."""

from tarmac.plans import descents_sql, extracts_sql, fits_sql, summaries_sql

_RESULT_QUERIES = {
    "origin_flight_counts": summaries_sql.ORIGIN_FLIGHT_COUNTS,
    "origin_delay_totals": summaries_sql.ORIGIN_DELAY_TOTALS,
    "origin_subset_to_text": extracts_sql.ORIGIN_SUBSET,
    "origin_subset_to_single_file": extracts_sql.ORIGIN_SUBSET_IN_SINGLE_FILE,
    "route_month_median_delays": summaries_sql.ROUTE_MONTH_MEDIAN_DELAYS,
    "delay_regression_least_squares": fits_sql.FIT_ON_LINES,
    "delay_regression_coordinate_descent": descents_sql.DESCENT_ON_LINES,
}

RESULT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{job}' AS job, count(*) AS n_rows FROM ({query})"
    for job, query in _RESULT_QUERIES.items()
)
