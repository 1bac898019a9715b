"""Counts, totals and medians computed directly from the raw lines, without an ingestion step."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    DEFAULT_AIRPORT,
    DELAY_COLUMNS,
    FIRST_HEADER_FIELD,
    ROUTE_MONTH_KEY,
    get_column_positions,
)
from tarmac.functions.fields import get_first_field, label
from tarmac.operators.cleaning import select_fields
from tarmac.operators.counts import validated_count_by_key, lookup_count, sum_by_key
from tarmac.operators.quantiles import Quantile, exact_quantiles
from tarmac.plans.inputs import LINES_TABLE, parse_line_fields, raw_lines
from tarmac.runtime import checkpoint, log_preview, make_scratch_path
from tarmac.sources.named_files import decode_file_name, write_named_files
from tarmac.sources.tables import contains_tables, read_table
from tarmac.sources.text import read_lines

log = logging.getLogger(__name__)

DELAY_MEDIANS = {
    "median_arr": Quantile("arr_delay"),
    "median_dep": Quantile("dep_delay"),
}


def origin_flight_counts(
    spark: SparkSession, source: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Count flights per origin and reconcile the counts with the input line count.

    Skips headers and lines too short to contain an origin. Logs the reconciliation totals, the
    count for `airport` and a preview of the result.
    """
    fields = select_fields(
        raw_lines(spark, source), get_column_positions("year", "origin")
    )
    return log_preview(count_flights_by_origin(fields, airport))


def count_flights_by_origin(fields: DataFrame, airport: str) -> DataFrame:
    """Return validated counts per origin from the `year` and `origin` fields of all lines."""
    skip_condition = (F.col("year") == FIRST_HEADER_FIELD) | F.isnull("origin")
    projected = fields.select("year", "origin")
    counts, n_lines, n_skipped = validated_count_by_key(
        projected, ["origin"], skip_condition
    )
    log.info(
        "the counts and %d skipped lines add up to all %d lines", n_skipped, n_lines
    )
    log.info(
        "%d flights left from %s", lookup_count(counts, "origin", airport), airport
    )
    return counts


def origin_delay_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the total departure delay, flight count and non-null delay count per origin."""
    return delay_totals(
        parse_line_fields(raw_lines(spark, source), ["origin"], integers=["dep_delay"])
    )


def delay_totals(flights: DataFrame) -> DataFrame:
    """Compute totals per origin from the batch or streaming output of `parse_line_fields`."""
    return sum_by_key(flights.filter(F.isnotnull("origin")), ["origin"], "dep_delay")


def route_month_median_delays(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact median arrival and departure delay per carrier, month and route.

    Each median ignores nulls in its own column and is null if all values are null. `route_key` is
    a group label such as `Q7-8-QZX-SFO`. Logs a preview of the result.
    """
    flights = parse_line_fields(
        raw_lines(spark, source), ROUTE_MONTH_KEY, integers=DELAY_COLUMNS
    )
    return log_preview(checkpoint(compute_median_delays(flights)))


def compute_median_delays(flights: DataFrame) -> DataFrame:
    """Compute medians per carrier, month and route from the output of `parse_line_fields`."""
    medians = exact_quantiles(
        flights.filter(F.isnotnull("dest")), ROUTE_MONTH_KEY, DELAY_MEDIANS
    )
    return medians.select(
        *ROUTE_MONTH_KEY, label(ROUTE_MONTH_KEY).alias("route_key"), *DELAY_MEDIANS
    )


def text_folder_scan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the lines, headers and characters in each text file.

    If the source is a table of lines, it is first written back to bzip2 files in `output`, and the
    counts are computed by reading those files.
    """
    if not contains_tables(spark, source):
        return _compute_file_stats(read_lines(spark, source))
    output = output or make_scratch_path(spark, "text-files")
    write_named_files(read_table(spark, source, LINES_TABLE), output)
    file_stats = _compute_file_stats(read_lines(spark, output))
    return file_stats.withColumn("file_name", decode_file_name("file_name"))


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(get_first_field("line") == FIRST_HEADER_FIELD).alias("n_headers"),
        F.sum(F.length("line")).alias("n_chars"),
    )
