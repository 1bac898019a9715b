"""DuckDB SQL for the final results of streaming jobs that have no batch equivalent."""

from tarmac.plans.inputs_sql import BASELINE, FITTED, VALID_FLIGHT_DATE

ROUTE_MEDIANS = """
SELECT unique_carrier, month, origin, dest,
       count(*) AS n,
       median(CAST(arr_delay AS DOUBLE)) AS median_arr,
       median(CAST(dep_delay AS DOUBLE)) AS median_dep
FROM flight_records
GROUP BY ALL
"""

REPORT_SCORES = f"""
SELECT report_id, {FITTED} AS fitted, arr_delay - fitted AS residual
FROM (SELECT DISTINCT * FROM flight_reports), {BASELINE}
"""

DAILY_ORIGIN_DELAYS = f"""
SELECT flight_date, origin,
       count(*) AS n_reports,
       count(dep_delay) AS n_observed,
       CAST(sum(dep_delay) AS BIGINT) AS total_dep_delay
FROM (SELECT DISTINCT *, {VALID_FLIGHT_DATE} AS flight_date FROM flight_reports)
WHERE received_at >= flight_date AND received_at < flight_date + INTERVAL 72 HOURS
GROUP BY ALL
"""
