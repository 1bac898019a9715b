"""DuckDB SQL equivalents of the default Python user functions."""

from tarmac.flights import DELAY_CAUSE_COLUMNS
from tarmac.plans.inputs_sql import (
    FLIGHT_LINES,
    VALID_FLIGHT_DATE,
    field_sql,
    integer_field_sql,
)

DEPARTURE_MINUTES = """
SELECT unique_carrier, flight_num, dep_time,
       CASE WHEN dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
            THEN dep_time // 100 * 60 + dep_time % 100 END AS dep_minute
FROM flight_records
"""

CONTRADICTED_WEEKDAYS = f"""
SELECT year, month, day_of_month, day_of_week, unique_carrier, flight_num, origin
FROM flight_records
WHERE day_of_week <> isodow({VALID_FLIGHT_DATE})
"""

DELAY_SUMMARIES = """
SELECT if(grouping(unique_carrier) = 1, 'all', 'carrier') AS scope,
       unique_carrier,
       count(*) AS n,
       CAST(sum(dep_delay) AS BIGINT) AS total,
       min(dep_delay) AS lowest,
       max(dep_delay) AS highest
FROM flight_records
WHERE dep_delay IS NOT NULL
GROUP BY ROLLUP (unique_carrier)
HAVING n > 0
"""

MEDIAN_ABSOLUTE_DEVIATIONS = """
SELECT unique_carrier, month, origin, dest,
       count(arr_delay) AS n_observed, mad(CAST(arr_delay AS DOUBLE)) AS mad
FROM flight_records
GROUP BY ALL
"""

DELAY_MINUTES_BY_CAUSE = " UNION ALL ".join(f"""
    SELECT year, month, day_of_month, unique_carrier, flight_num,
           '{cause}' AS cause, {cause} AS minutes
    FROM flight_records
    WHERE {cause} > 0
    """ for cause in DELAY_CAUSE_COLUMNS)

MEDIAN_DELAYS_AND_GAINS = """
SELECT unique_carrier, month, origin, dest,
       count(*) AS n,
       median(CAST(arr_delay AS DOUBLE)) AS median_arr,
       median(CAST(dep_delay AS DOUBLE)) AS median_dep,
       count(CAST(dep_delay AS DOUBLE) - arr_delay) AS n_complete,
       median(CAST(dep_delay AS DOUBLE) - arr_delay) AS median_gain
FROM flight_records
GROUP BY ALL
"""

AIRPORT_TRAFFIC = f"""
WITH flights AS (FROM {FLIGHT_LINES} WHERE {field_sql("dest")} IS NOT NULL)
SELECT airport,
       count(dep_delay) AS n_departures,
       count(arr_delay) AS n_arrivals,
       CAST(coalesce(sum(dep_delay), 0) AS BIGINT) AS total_dep_delay,
       CAST(coalesce(sum(arr_delay), 0) AS BIGINT) AS total_arr_delay
FROM (SELECT {field_sql("origin")} AS airport, coalesce({integer_field_sql("dep_delay")}, 0) AS dep_delay
      FROM flights
      UNION ALL BY NAME
      SELECT {field_sql("dest")} AS airport, coalesce({integer_field_sql("arr_delay")}, 0) AS arr_delay
      FROM flights)
GROUP BY ALL
"""
