"""Jobs that extract subsets and reformatted copies of the flight data for downstream consumers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    COLUMNS,
    DEFAULT_AIRPORT,
    DELAY_SAMPLE_FILTER,
    DELAY_COLUMNS,
    HEADER_FIELDS,
    FIRST_HEADER_FIELD,
    ROUTE_MONTH_KEY,
    get_column_positions,
)
from tarmac.functions.fields import (
    NULL_TOKEN,
    SENTINEL,
    field_contains,
    label,
    replace_token,
)
from tarmac.operators.cleaning import (
    RowFilter,
    drop_headers,
    fill_nulls,
    fill_with_flags,
    select_fields,
)
from tarmac.plans.inputs import (
    flight_records,
    load_numbered_lines,
    raw_lines,
    parse_regression_sample,
)
from tarmac.runtime import repartition_if_requested, make_scratch_path
from tarmac.sources import text
from tarmac.sources.folders import Folder


def origin_contains(airport: str) -> Column:
    """Return a condition that is true if the origin field of `line` contains `airport`."""
    return field_contains("line", COLUMNS.index("origin"), airport)


def departures(lines: DataFrame, airport: str) -> DataFrame:
    """Return the raw lines whose origin contains `airport`."""
    return lines.filter(origin_contains(airport)).select("line")


def origin_subset_to_text(
    spark: SparkSession,
    source: str,
    airport: str = DEFAULT_AIRPORT,
    output: str | None = None,
) -> DataFrame:
    """Write one airport's departures to a directory of text files, and read the lines back."""
    output = output or make_scratch_path(spark, "departures")
    text.write_lines(departures(raw_lines(spark, source), airport), output)
    return text.read_lines(spark, output).select("line")


def origin_subset_to_single_file(
    spark: SparkSession,
    source: str,
    airport: str = DEFAULT_AIRPORT,
    output: str | None = None,
) -> DataFrame:
    """Write one airport's departures to a single text file, for use on a single machine.

    Returns the file's lines, each with `n_files`, the number of data files in the output directory.
    """
    output = output or make_scratch_path(spark, "departures")
    text.write_single_file(departures(raw_lines(spark, source), airport), output)
    n_files = F.lit(len(Folder(spark, output).names())).alias("n_files")
    return text.read_lines(spark, output).select("line", n_files)


def rebalance_text_files(
    spark: SparkSession, source: str, n_files: int = 24, output: str | None = None
) -> DataFrame:
    """Repartition the raw lines evenly into `n_files` files, and return the line count per file."""
    output = output or make_scratch_path(spark, "even-files")
    text.write_balanced_files(raw_lines(spark, source), output, n_files)
    return text.count_lines_per_file(spark, output, n_files)


def export_records_as_text(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Export the archive as bzip2 text files with headers, and return the exported data lines.

    Writes one file per input partition, or `partitions` files if specified.
    """
    output = output or make_scratch_path(spark, "export")
    flights = repartition_if_requested(
        flight_records(spark, source).select(*COLUMNS), partitions
    )
    text.write_delimited(flights, output, HEADER_FIELDS)
    return drop_headers(text.read_lines(spark, output), FIRST_HEADER_FIELD).select(
        "line"
    )


def project_fields(
    spark: SparkSession, source: str, fields: Mapping[str, int] | None = None
) -> DataFrame:
    """Select fields by position from non-header lines, by default the route and delay fields."""
    fields = fields or get_column_positions(*ROUTE_MONTH_KEY, *DELAY_COLUMNS)
    lines = drop_headers(load_numbered_lines(spark, source), FIRST_HEADER_FIELD)
    return select_fields(lines, fields, keep=["line_id"])


def replace_missing_tokens(
    spark: SparkSession, source: str, sentinel: str = str(SENTINEL)
) -> DataFrame:
    """Replace every field that is exactly `NA` in the raw lines with the sentinel."""
    line = replace_token("line", NULL_TOKEN, sentinel).alias("line")
    return load_numbered_lines(spark, source).select("line_id", line)


def screened_sample(
    spark: SparkSession, source: str, screen: RowFilter = DELAY_SAMPLE_FILTER
) -> DataFrame:
    """Extract the regression sample with source line IDs, dropping incomplete rows and outliers."""
    return parse_regression_sample(
        load_numbered_lines(spark, source), screen, keep=["line_id"]
    )


def fill_sentinel(
    spark: SparkSession, source: str, sentinel: int = SENTINEL
) -> DataFrame:
    """Replace the archive's nulls with a sentinel, for consumers that do not support nulls."""
    return fill_nulls(flight_records(spark, source), sentinel)


def fill_delays_with_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each flight's route key and delays, filling nulls with 0 and flagging observed values."""
    flag_cols = {"arr_delay": "arr_seen", "dep_delay": "dep_seen"}
    route_key = label(ROUTE_MONTH_KEY).alias("route_key")
    return fill_with_flags(
        flight_records(spark, source).select(route_key, *flag_cols), flag_cols
    )
