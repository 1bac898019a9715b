"""Loaders and parsers for job inputs.

A data folder may contain any of these tables, each stored as `<name>.parquet`:

* `flight_lines`: the raw text files as `line_id`, `file_name` and `line`
* `flight_records`: the typed archive, with the flight columns
* `flight_reports`: new flights and corrections, with `report_id` and `received_at`
* `delay_features`: a vector of `features` and an `arr_delay` per observation
* `delay_models`: stored coefficients as `model_name`, `term` and `coef`

A folder of text files can be used in place of `flight_lines`, and the output of any job that writes
an archive can be used in place of `flight_records`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    DELAY_MODEL,
    DELAY_SAMPLE_FILTER,
    FIRST_HEADER_FIELD,
    LINEAGE_COLUMNS,
    get_column_positions,
)
from tarmac.operators.cleaning import RowFilter, drop_headers, select_fields
from tarmac.regression.scoring import collect_coefficients
from tarmac.sources.folders import Folder
from tarmac.sources.reopening import open_archive
from tarmac.sources.tables import contains_tables, read_table, stream_table
from tarmac.sources.text import (
    collect_file_paths,
    read_lines,
    read_numbered_lines,
    stream_files,
    stream_lines,
)

LINES_TABLE = "flight_lines"
RECORDS_TABLE = "flight_records"
REPORTS_TABLE = "flight_reports"
FEATURES_TABLE = "delay_features"
MODELS_TABLE = "delay_models"

DEFAULT_MODEL = "baseline"


def raw_lines(spark: SparkSession, source: str) -> DataFrame:
    """Load `file_name` and `line` from the `flight_lines` table or a folder of text files."""
    if contains_tables(spark, source):
        return read_table(spark, source, LINES_TABLE).select("file_name", "line")
    return read_lines(spark, source)


def load_numbered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Load raw lines with a unique `line_id` that preserves line order within each file."""
    if contains_tables(spark, source):
        return read_table(spark, source, LINES_TABLE)
    return read_numbered_lines(spark, source)


def stream_raw_lines(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    """Return the streaming equivalent of `raw_lines`."""
    if contains_tables(spark, source):
        return stream_table(spark, source, LINES_TABLE, files_per_batch).select(
            "file_name", "line"
        )
    return stream_lines(spark, source, files_per_batch)


def stream_numbered_lines(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream and a function mapping each micro-batch to `load_numbered_lines` format."""
    if contains_tables(spark, source):
        return (
            stream_table(spark, source, LINES_TABLE, files_per_batch),
            lambda lines: lines,
        )
    files = stream_files(spark, source, files_per_batch)
    return files, lambda batch: read_numbered_lines(spark, collect_file_paths(batch))


def flight_records(spark: SparkSession, source: str) -> DataFrame:
    """Load the current flight records from a data folder or directly from an archive folder."""
    table = Folder(spark, f"{source}/{RECORDS_TABLE}.parquet")
    return open_archive(table if table.exists() else Folder(spark, source)).drop(
        *LINEAGE_COLUMNS
    )


def parse_line_fields(
    lines: DataFrame,
    text: Sequence[str] = (),
    integers: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop headers and parse flight columns: `text` as raw strings, `integers` as ints or null."""
    positions = get_column_positions(*text, *integers)
    return select_fields(
        drop_headers(lines, FIRST_HEADER_FIELD), positions, integers, keep
    )


def parse_regression_sample(
    lines: DataFrame,
    row_filter: RowFilter = DELAY_SAMPLE_FILTER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the columns used by `row_filter` and apply it. Non-integer fields count as missing."""
    return row_filter.apply(
        parse_line_fields(lines, integers=row_filter.columns, keep=keep)
    )


def load_regression_sample(spark: SparkSession, source: str) -> DataFrame:
    """Load the archived flights used to fit the delay model."""
    return DELAY_SAMPLE_FILTER.apply(flight_records(spark, source))


def load_coefficients(spark: SparkSession, source: str, model_name: str) -> list[float]:
    """Load a stored delay model's coefficients in term order."""
    model = read_table(spark, source, MODELS_TABLE).filter(
        F.col("model_name") == model_name
    )
    return collect_coefficients(model, DELAY_MODEL)
