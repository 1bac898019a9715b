"""The full analysis of the raw lines as a single restartable job."""

import json
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    DEFAULT_AIRPORT,
    DELAY_MODEL,
    DELAY_SAMPLE_FILTER,
    DELAY_COLUMNS,
    FIRST_HEADER_FIELD,
    ROUTE_MONTH_KEY,
    get_column_positions,
)
from tarmac.operators.cleaning import select_fields
from tarmac.plans.descents import descent_fit
from tarmac.plans.extracts import origin_contains
from tarmac.plans.fits import fit_least_squares
from tarmac.plans.inputs import raw_lines
from tarmac.plans.summaries import (
    delay_totals,
    count_flights_by_origin,
    compute_median_delays,
)
from tarmac.regression.products import compute_design_products
from tarmac.runtime import run_concurrently, make_scratch_path
from tarmac.sources.folders import Folder, write_parquet
from tarmac.sources.text import write_lines, write_single_file

log = logging.getLogger(__name__)

_ARGUMENTS_FILE = "_arguments.json"

# Maps each result's output folder name to its writer function.
WRITERS = {
    "origin_flight_counts": write_parquet,
    "origin_delay_totals": write_parquet,
    "origin_subset_to_text": write_lines,
    "origin_subset_to_single_file": write_single_file,
    "route_month_median_delays": write_parquet,
    "delay_regression_least_squares": write_parquet,
    "delay_regression_coordinate_descent": write_parquet,
}


def full_analysis_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    airport: str = DEFAULT_AIRPORT,
) -> DataFrame:
    """Write the counts, totals, subsets, medians and both fits to separate folders under `output`.

    The raw text is scanned once for all results. A folder appears only when its write is complete,
    so a restarted run skips completed results and recomputes the rest. Restarting with a different
    source or airport raises `ValueError`. Returns the row count of each result.
    """
    folder = Folder(spark, output or make_scratch_path(spark, "analysis"))
    _record_or_validate_arguments(
        folder, {"source": Folder(spark, source).path, "airport": airport}
    )
    completed = folder.names()
    if missing := [name for name in WRITERS if name not in completed]:
        log.info("computing %s", ", ".join(missing))
        with folder.workspace() as workspace:
            extract = _extract_fields(raw_lines(spark, source), airport)
            builders = _get_result_builders(
                write_parquet(extract, f"{workspace.path}/extract"), airport
            )

            def write_result(name: str) -> None:
                WRITERS[name](builders[name](), f"{folder.path}/{name}")

            run_concurrently(spark, *[partial(write_result, name) for name in missing])
    return reduce(DataFrame.union, [_size(folder, name) for name in WRITERS])


def _record_or_validate_arguments(folder: Folder, arguments: dict[str, str]) -> None:
    """Save the arguments on the first run; on later runs, raise if they do not match."""
    if not (folder / _ARGUMENTS_FILE).exists():
        folder.write_note(_ARGUMENTS_FILE, json.dumps(arguments))
    elif (
        saved_arguments := json.loads(folder.read_note(_ARGUMENTS_FILE))
    ) != arguments:
        raise ValueError(
            f"{folder.path} holds the results of another run: {saved_arguments}"
        )


def _extract_fields(lines: DataFrame, airport: str) -> DataFrame:
    """Extract the fields the results need, keeping the raw `line` only for the airport subset."""
    int_columns = [*DELAY_COLUMNS, *DELAY_SAMPLE_FILTER.columns]
    fields = select_fields(
        lines,
        get_column_positions("year", *ROUTE_MONTH_KEY, *int_columns),
        int_columns,
        ["line"],
    )
    return fields.withColumn("line", F.when(origin_contains(airport), F.col("line")))


def _get_result_builders(
    extract: DataFrame, airport: str
) -> dict[str, Callable[[], DataFrame]]:
    flights = extract.filter(F.col("year") != FIRST_HEADER_FIELD)
    subset = extract.select("line").dropna()
    spark = extract.sparkSession
    products = compute_design_products(DELAY_SAMPLE_FILTER.apply(flights), DELAY_MODEL)
    return {
        "origin_flight_counts": lambda: count_flights_by_origin(extract, airport),
        "origin_delay_totals": lambda: delay_totals(flights),
        "origin_subset_to_text": lambda: subset,
        "origin_subset_to_single_file": lambda: subset,
        "route_month_median_delays": lambda: compute_median_delays(flights),
        "delay_regression_least_squares": lambda: fit_least_squares(spark, products),
        "delay_regression_coordinate_descent": lambda: descent_fit(spark, products),
    }


def _size(folder: Folder, name: str) -> DataFrame:
    file_format = "parquet" if WRITERS[name] is write_parquet else "text"
    df = folder.spark.read.load(f"{folder.path}/{name}", file_format)
    return df.agg(F.lit(name).alias("job"), F.count("*").alias("n_rows"))
