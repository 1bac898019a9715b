"""Spark SQL queries over the flights, registered as the temporary view `records`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import DEFAULT_AIRPORT
from tarmac.plans.archives import parse_sentinel_records
from tarmac.plans.extracts import origin_contains
from tarmac.plans.inputs import flight_records, raw_lines
from tarmac.runtime import repartition_if_requested, log_preview, make_scratch_path
from tarmac.sources.folders import write_parquet

log = logging.getLogger(__name__)

_DEPARTURES = """
SELECT year, month, day_of_week, crs_dep_time, dep_delay, arr_delay, dest
FROM records
WHERE origin = :airport
"""

# Pre-aggregate by delay so that the median processes each distinct value only once.
_WEEKDAY_HOUR_DELAYS = """
WITH counted AS (
  SELECT day_of_week,
         IF(crs_dep_time BETWEEN 0 AND 2400, INT(crs_dep_time DIV 100 % 24), NULL) AS dep_hour,
         arr_delay,
         count(*) AS flights,
         count(dep_delay) AS departed,
         sum(dep_delay) AS total_dep_delay
  FROM records
  WHERE origin = :airport
  GROUP BY ALL
)
SELECT day_of_week,
       dep_hour,
       sum(flights) AS n,
       try_divide(sum(total_dep_delay), sum(departed)) AS mean_dep_delay,
       percentile(arr_delay, 0.5, flights) AS median_arr_delay
FROM counted
GROUP BY ALL
"""


def query_records(
    records_df: DataFrame, statement: str, **parameters: object
) -> DataFrame:
    """Register the temporary view `records` and run a SQL statement with `:named` parameters."""
    records_df.createOrReplaceTempView("records")
    return records_df.sparkSession.sql(statement, args=parameters)


def sql_origin_subset(
    spark: SparkSession,
    source: str,
    airport: str = DEFAULT_AIRPORT,
    output: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Parse the raw lines into a typed view and select one airport's departures with SQL.

    Missing values are encoded as the sentinel. The job logs the result's row count, the number of
    raw lines whose origin contains `airport`, and the number of invalid lines, all in one scan of
    the input. Set `partitions` to parallelise parsing when the input has few splits.
    """
    output = output or make_scratch_path(spark, "departures")
    lines_df = repartition_if_requested(
        raw_lines(spark, source).select("line"), partitions
    )
    records_df, metrics = parse_sentinel_records(
        lines_df, n_raw=F.count_if(origin_contains(airport))
    )
    departures_df = write_parquet(
        query_records(records_df, _DEPARTURES, airport=airport), output
    )
    n_selected = departures_df.count()
    n_raw = metrics["n_raw"]
    log.info(
        "%d flights left from %s; %d raw lines name it", n_selected, airport, n_raw
    )
    log.info("%d lines were invalid", metrics["n_invalid"])
    return log_preview(departures_df)


def sql_delay_by_weekday_hour(
    spark: SparkSession, source: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Query the archive in SQL for one airport's delays by weekday and scheduled hour."""
    return query_records(
        flight_records(spark, source), _WEEKDAY_HOUR_DELAYS, airport=airport
    )
