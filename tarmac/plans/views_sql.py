"""DuckDB SQL equivalents of the queries on the `records` view."""

from tarmac.plans.inputs_sql import SENTINEL_RECORDS

AIRPORT_DEPARTURES = f"""
SELECT year, month, day_of_week, crs_dep_time, dep_delay, arr_delay, dest
FROM {SENTINEL_RECORDS}
WHERE origin = 'SFO'
"""

DELAY_BY_WEEKDAY_HOUR = """
SELECT day_of_week,
       CASE WHEN crs_dep_time = 2400 THEN 0
            WHEN crs_dep_time BETWEEN 0 AND 2399 THEN crs_dep_time // 100 END AS dep_hour,
       count(*) AS n,
       avg(dep_delay) AS mean_dep_delay,
       median(CAST(arr_delay AS DOUBLE)) AS median_arr_delay
FROM flight_records
WHERE origin = 'SFO'
GROUP BY ALL
"""
