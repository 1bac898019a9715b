"""DuckDB reference queries for the delay reports."""

from tarmac.plans.inputs_sql import VALID_FLIGHT_DATE

CARRIER_YEAR_PUNCTUALITY = """
SELECT unique_carrier, year,
       count(*) AS n,
       count(arr_delay) AS n_observed,
       avg(arr_delay) AS mean_arr_delay,
       100 * avg(CAST(arr_delay >= 15 AS INT)) AS pct_late,
       100 * avg(if(cancelled = 1, 1, 0)) AS pct_cancelled
FROM flight_records
GROUP BY ALL
"""

ORIGIN_DELAY_QUANTILES = """
SELECT origin,
       count(delay) AS n_observed,
       quantile_cont(delay, 0.25) AS p25,
       quantile_cont(delay, 0.50) AS p50,
       quantile_cont(delay, 0.75) AS p75,
       quantile_cont(delay, 0.95) AS p95,
       quantile_cont(delay, 0.99) AS p99
FROM (SELECT origin, CAST(dep_delay AS DOUBLE) AS delay FROM flight_records)
GROUP BY ALL
"""

WORST_ROUTES_BY_MEDIAN = """
SELECT unique_carrier,
       CAST(row_number() OVER (
         PARTITION BY unique_carrier ORDER BY median_arr DESC, n DESC, origin, dest
       ) AS INT) AS place,
       origin, dest, n, median_arr
FROM (SELECT unique_carrier, origin, dest,
             count(arr_delay) AS n, median(CAST(arr_delay AS DOUBLE)) AS median_arr
      FROM flight_records
      WHERE unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      GROUP BY ALL
      HAVING n >= 10)
QUALIFY place <= 5
"""

EXCESS_OVER_ROUTE_MEDIAN = """
SELECT year, month, day_of_month, unique_carrier, flight_num, origin, dest, arr_delay,
       median(CAST(arr_delay AS DOUBLE)) OVER route AS median_arr,
       arr_delay - median_arr AS excess
FROM flight_records
WINDOW route AS (PARTITION BY unique_carrier, month, origin, dest)
"""

_PAIR_ORDER = "ORDER BY arr_delay NULLS FIRST, dep_delay NULLS FIRST"
_LISTED_PAIRS = f"""string_agg(
  coalesce(CAST(arr_delay AS VARCHAR), 'NA') || ':' || coalesce(CAST(dep_delay AS VARCHAR), 'NA'),
  ',' {_PAIR_ORDER}
)"""

GROUP_DELAY_VALUES = f"""
SELECT unique_carrier, month, origin, dest, count(*) AS n, {_LISTED_PAIRS} AS delays
FROM flight_records
GROUP BY ALL
"""

GROUP_DELAY_PAGES = f"""
SELECT unique_carrier, month, origin, dest, page, count(*) AS n, {_LISTED_PAIRS} AS delays
FROM (SELECT *, (row_number() OVER route - 1) // 1000 AS page
      FROM flight_records
      WINDOW route AS (PARTITION BY unique_carrier, month, origin, dest {_PAIR_ORDER}))
GROUP BY ALL
"""

KNOCK_ON_DELAYS = f"""
WITH legs AS (
  SELECT tail_num, {VALID_FLIGHT_DATE} AS flight_date, crs_dep_time,
         max(dep_delay) AS dep_delay, max(arr_delay) AS arr_delay
  FROM flight_records
  WHERE tail_num <> '' AND flight_records.dep_delay IS NOT NULL AND flight_date IS NOT NULL
    AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
  GROUP BY ALL
),
timed AS (
  SELECT *, 1440 * (flight_date - DATE '1970-01-01') + crs_dep_time // 100 * 60
            + crs_dep_time % 100 AS minutes
  FROM legs
),
followed AS (
  SELECT * EXCLUDE (minutes),
         lag(arr_delay) OVER aircraft AS prev_arr_delay,
         minutes - lag(minutes) OVER aircraft AS gap_minutes,
         row_number() OVER aircraft AS place
  FROM timed
  WINDOW aircraft AS (PARTITION BY tail_num ORDER BY flight_date, crs_dep_time)
)
SELECT * EXCLUDE (place),
       place - max(if(dep_delay >= 15 AND prev_arr_delay >= 15 AND gap_minutes < 1440, 0, place))
               OVER (PARTITION BY tail_num ORDER BY place) AS chain_length
FROM followed
"""
