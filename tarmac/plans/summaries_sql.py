"""DuckDB SQL for the summary statistics of the raw lines."""

from tarmac.plans.inputs_sql import (
    FLIGHT_LINES,
    SPLIT_LINES,
    field_sql,
    integer_field_sql,
)

ORIGIN_DELAY_TOTALS = f"""
SELECT {field_sql("origin")} AS origin,
       CAST(sum({integer_field_sql("dep_delay")}) AS BIGINT) AS total_dep_delay,
       count(*) AS n,
       count({integer_field_sql("dep_delay")}) AS n_observed
FROM {FLIGHT_LINES}
WHERE origin IS NOT NULL
GROUP BY ALL
"""

ORIGIN_FLIGHT_COUNTS = f"SELECT origin, n FROM ({ORIGIN_DELAY_TOTALS})"

ROUTE_MONTH_MEDIAN_DELAYS = f"""
SELECT unique_carrier, month, origin, dest,
       concat_ws('-', unique_carrier, month, origin, dest) AS route_key,
       median(CAST(arr_delay AS DOUBLE)) AS median_arr,
       median(CAST(dep_delay AS DOUBLE)) AS median_dep
FROM (SELECT {field_sql("unique_carrier")} AS unique_carrier, {field_sql("month")} AS month,
             {field_sql("origin")} AS origin, {field_sql("dest")} AS dest,
             {integer_field_sql("arr_delay")} AS arr_delay, {integer_field_sql("dep_delay")} AS dep_delay
      FROM {FLIGHT_LINES})
WHERE dest IS NOT NULL
GROUP BY ALL
"""

TEXT_FOLDER_SCAN = f"""
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (f[1] = 'Year') AS n_headers,
       CAST(sum(length(line)) AS BIGINT) AS n_chars
FROM {SPLIT_LINES}
GROUP BY ALL
"""
