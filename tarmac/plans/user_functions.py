"""Analyses written as plain Python functions, one for each way to run user code on Spark.

Each job takes its functions and their input columns as arguments.
`tarmac.operators.custom` provides the same operations for any table.
"""

import datetime
import logging
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.flights import (
    COLUMNS,
    DELAY_CAUSE_COLUMNS,
    DELAY_COLUMNS,
    FLIGHT_DATE_COLUMNS,
    FIRST_HEADER_FIELD,
    ROUTE_MONTH_KEY,
)
from tarmac.operators import custom
from tarmac.operators.counted import CountedValues, median_from_counts
from tarmac.plans.inputs import flight_records, raw_lines
from tarmac.regression.descent import StoppingCriteria
from tarmac.runtime import checkpoint, create_local_df, make_scratch_path
from tarmac.sources.folders import write_parquet
from tarmac.sources.tables import read_table

log = logging.getLogger(__name__)

_FLIGHT_KEY_COLUMNS = (*FLIGHT_DATE_COLUMNS, "unique_carrier", "flight_num")
_CAUSES_SCHEMA = (
    "year int, month int, day_of_month int, unique_carrier string, flight_num int,"
    " cause string, minutes int"
)
_GAINS_SCHEMA = (
    "n long, median_arr double, median_dep double, n_complete long, median_gain double"
)
_DELAY_SUMMARY = """IF(
  dep_delay IS NULL,
  NULL,
  struct(1L AS n, BIGINT(dep_delay) AS total, dep_delay AS lowest, dep_delay AS highest)
)"""
_TRAFFIC_SCHEMA = "struct<n_departures long, n_arrivals long, total_dep_delay long, total_arr_delay long>"
_INTEGER = re.compile("[+-]?[0-9]{1,9}")
_DELAYS_AND_AIRPORTS = slice(COLUMNS.index("arr_delay"), COLUMNS.index("dest") + 1)

# Initial weight, mean and standard deviation of the on-time and delayed departure components.
_INITIAL_MIXTURE_PARAMS = np.array([[0.5, 0, 5], [0.5, 30, 30]])


def minute_of_day(clock_time: int | None) -> int | None:
    """Convert an hhmm time to minutes since midnight, or `None` if it is missing or invalid."""
    if clock_time is None or not 0 <= clock_time <= 2400:
        return None
    hours, minutes = divmod(clock_time, 100)
    return 60 * hours + minutes if minutes < 60 else None


def user_row_function(
    spark: SparkSession,
    source: str,
    function: Callable = minute_of_day,
    result_type: str = "int",
    columns: Sequence[str] = ("dep_time",),
    result_name: str = "dep_minute",
    keep: Sequence[str] = ("unique_carrier", "flight_num"),
) -> DataFrame:
    """Apply a Python UDF to each flight; by default, convert the departure time to minutes."""
    result_col = custom.apply_row_udf(function, columns, result_type).alias(result_name)
    return flight_records(spark, source).select(
        *dict.fromkeys([*keep, *columns]), result_col
    )


def contradicts_date(
    year: int | None, month: int | None, day: int | None, weekday: int | None
) -> bool | None:
    """Return whether the weekday mismatches the date; `None` for nulls or an invalid date."""
    if None in (year, month, day, weekday):
        return None
    try:
        return datetime.date(year, month, day).isoweekday() != weekday
    except ValueError:
        return None


def user_row_predicate(
    spark: SparkSession,
    source: str,
    test: Callable = contradicts_date,
    columns: Sequence[str] = (*FLIGHT_DATE_COLUMNS, "day_of_week"),
    keep: Sequence[str] = ("unique_carrier", "flight_num", "origin"),
) -> DataFrame:
    """Filter flights with a Python predicate; by default, keep those with an incorrect weekday."""
    filtered_df = custom.filter_rows(flight_records(spark, source), test, columns)
    return filtered_df.select(*dict.fromkeys([*columns, *keep]))


def merge_summaries(first: tuple, second: tuple) -> tuple:
    """Merge two (count, sum, min, max) summaries."""
    counts, totals, minimums, maximums = zip(first, second)
    return sum(counts), sum(totals), min(minimums), max(maximums)


def user_keyed_reduce(
    spark: SparkSession,
    source: str,
    merge: Callable = merge_summaries,
    value: str = _DELAY_SUMMARY,
    keys: Sequence[str] = ("unique_carrier",),
    scope: str = "carrier",
) -> DataFrame:
    """Reduce values in Python, by key and globally; by default, summarise departure delays.

    `value` is a column name or SQL expression; flights for which it is null are skipped. Per-key
    rows are labelled with `scope`, and the grand total row with `all`.
    """
    values_df = flight_records(spark, source).withColumn("value", F.expr(value))
    per_key_df = checkpoint(
        custom.reduce_by_key(values_df, keys, "value", merge, count_copies=True)
    )
    result_df = custom.reduce_by_key(per_key_df, [], "value", merge).withColumn(
        "scope", F.lit("all")
    )
    if keys:
        per_key_df = per_key_df.withColumn("scope", F.lit(scope))
        result_df = per_key_df.unionByName(result_df, allowMissingColumns=True)
    return result_df.select("scope", *keys, _get_field_selector(result_df, "value"))


def median_absolute_deviation(values: CountedValues) -> tuple[int, float | None]:
    """Return the count and median absolute deviation (MAD) of the non-null values."""
    observed = [
        (value, count) for value, count in values.counts.items() if value is not None
    ]
    median = median_from_counts(observed)
    deviations = [(abs(value - median), count) for value, count in observed]
    return len(values) - values.count(None), median_from_counts(deviations)


def user_group_function(
    spark: SparkSession,
    source: str,
    function: Callable = median_absolute_deviation,
    schema: str = "n_observed long, mad double",
    column: str = "arr_delay",
    keys: Sequence[str] = ROUTE_MONTH_KEY,
) -> DataFrame:
    """Apply a Python function to each group's values; by default, find the MAD of route delays."""
    return custom.apply_to_groups(
        flight_records(spark, source), keys, column, function, schema
    )


def delays_and_gain(pairs: CountedValues) -> tuple:
    """Summarise (arrival delay, departure delay) pairs.

    Return the pair count, the median of each delay, the count of pairs without nulls, and their
    median gain (departure delay minus arrival delay).
    """
    counts = pairs.counts.items()
    gains = [
        (dep - arr, count) for (arr, dep), count in counts if None not in (arr, dep)
    ]
    medians = [
        median_from_counts((pair[index], count) for pair, count in counts)
        for index in (0, 1)
    ]
    return (
        len(pairs),
        *medians,
        sum(count for _, count in gains),
        median_from_counts(gains),
    )


def user_group_measures(
    spark: SparkSession,
    source: str,
    function: Callable = delays_and_gain,
    schema: str = _GAINS_SCHEMA,
    measures: Sequence[str] = DELAY_COLUMNS,
    keys: Sequence[str] = ROUTE_MONTH_KEY,
) -> DataFrame:
    """Apply a Python function to several measures of each group, passed as one tuple per flight.

    By default, compute each route's median delays and the median time recovered after departure.
    """
    flights_df = flight_records(spark, source)
    return custom.apply_to_groups(
        flights_df, keys, list(measures), function, schema, few_repeats=True
    )


def list_delay_causes(flights: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Unpivot the delay cause columns into `cause` and `minutes`, keeping only positive delays."""
    for cause in DELAY_CAUSE_COLUMNS:
        delayed = flights.select([*_FLIGHT_KEY_COLUMNS, cause]).filter(
            pc.greater(flights[cause], 0)
        )
        renamed = delayed.rename_columns([*_FLIGHT_KEY_COLUMNS, "minutes"])
        yield renamed.append_column("cause", pa.repeat(cause, renamed.num_rows))


def user_batch_function(
    spark: SparkSession,
    source: str,
    function: Callable = list_delay_causes,
    schema: str = _CAUSES_SCHEMA,
    columns: Sequence[str] = (*_FLIGHT_KEY_COLUMNS, *DELAY_CAUSE_COLUMNS),
) -> DataFrame:
    """Map a Python function over Arrow batches of flights; by default, unpivot the delay causes."""
    return custom.map_batches(
        flight_records(spark, source).select(*columns), function, schema
    )


def names_both_airports(line: str) -> bool:
    """Return whether a line has enough fields to include `dest` and is not a header."""
    return line.count(",") >= COLUMNS.index("dest") and not line.startswith(
        f"{FIRST_HEADER_FIELD},"
    )


def airport_traffic(line: str) -> Iterator[tuple[str, tuple]]:
    """Yield (airport, (departures, arrivals, dep_delay, arr_delay)) for a line's two airports."""
    *delays, origin, dest = line.split(",", _DELAYS_AND_AIRPORTS.stop)[
        _DELAYS_AND_AIRPORTS
    ]
    arr_delay, dep_delay = (
        int(text) if _INTEGER.fullmatch(text) else 0 for text in delays
    )
    yield origin, (1, 0, dep_delay, 0)
    yield dest, (0, 1, 0, arr_delay)


def add_entries(first: tuple, second: tuple) -> tuple:
    return tuple(map(sum, zip(first, second)))


def user_line_map_reduce(
    spark: SparkSession,
    source: str,
    test: Callable = names_both_airports,
    mapper: Callable = airport_traffic,
    merge: Callable = add_entries,
    key_name: str = "airport",
    key_type: str = "string",
    value_type: str = _TRAFFIC_SCHEMA,
    batched: bool = False,
    table: str | None = None,
    columns: Sequence[str] = ("line",),
    output: str | None = None,
) -> DataFrame:
    """Run a Python filter, map and reduce over the raw lines, and write the result to `output`.

    By default, sum each airport's departures, arrivals and delays. If `table` is set, the functions
    receive that table's `columns` instead of a line. See `custom.map_reduce` for their signatures.
    """
    input_df = read_table(spark, source, table) if table else raw_lines(spark, source)
    reduced_df = custom.map_reduce(
        input_df.select(*columns), test, mapper, merge, key_type, value_type, batched
    )
    result_df = reduced_df.select(
        F.col("key").alias(key_name), _get_field_selector(reduced_df, "value")
    )
    return write_parquet(result_df, output or make_scratch_path(spark, "map-reduce"))


def mixture_sums(values: pa.RecordBatch, components: np.ndarray) -> np.ndarray:
    """Compute the sufficient statistics of a Gaussian mixture (the E-step).

    For each component, sum the responsibilities and the responsibility-weighted deviations and
    squared deviations from its mean.
    """
    weight, mean, sd = components.T
    deviations = np.asarray(values.column(0), dtype=float)[:, None] - mean
    with np.errstate(divide="ignore"):
        log_probs = np.log(weight / sd) - (deviations / sd) ** 2 / 2
    responsibilities = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
    responsibilities /= responsibilities.sum(axis=1, keepdims=True)
    return np.column_stack(
        [(responsibilities * deviations**power).sum(axis=0) for power in range(3)]
    )


def refit_mixture(sums: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Update the components from `mixture_sums` (the M-step), flooring standard deviations at 1."""
    soft_counts = sums[:, 0]
    mean_shift, second_moment = (
        sums[:, 1:] / np.where(soft_counts > 0, soft_counts, 1)[:, None]
    ).T
    sd = np.sqrt(np.maximum(second_moment - mean_shift**2, 1))
    return np.column_stack(
        [soft_counts / soft_counts.sum(), components[:, 1] + mean_shift, sd]
    )


def user_iterative_fit(
    spark: SparkSession,
    source: str,
    summarise: Callable = mixture_sums,
    update: Callable = refit_mixture,
    start: Sequence = _INITIAL_MIXTURE_PARAMS,
    names: Sequence[str] = ("weight", "mean", "sd"),
    columns: Sequence[str] = ("dep_delay",),
    tolerance: float = StoppingCriteria.tolerance,
    max_rounds: int = StoppingCriteria.max_sweeps,
) -> DataFrame:
    """Iterate a Python estimator to convergence; by default, fit an on-time/delayed mixture.

    Flights missing any of `columns` are dropped; see `custom.iterate_until_converged`. Parameters
    are logged after each iteration and returned as one row per `component` with columns `names`.
    """
    complete_df = flight_records(spark, source).select(*columns).dropna()
    if not (n := complete_df.count()):
        raise ValueError(f"no flight has a value of {', '.join(columns)}")
    for state in custom.iterate_until_converged(
        complete_df, summarise, update, start, tolerance, max_rounds
    ):
        log.info("round %d gave %s, a change of %.6g", state.number, *state[1:3])
    components = enumerate(state.parameters.reshape(-1, len(names)).tolist(), 1)
    result_rows = [
        (index, *values, n, state.number, state.converged)
        for index, values in components
    ]
    parameter_ddl = ", ".join(f"`{name}` double" for name in names)
    schema = f"component int, {parameter_ddl}, n long, rounds int, converged boolean"
    return create_local_df(spark, result_rows, schema)


def _get_field_selector(rows: DataFrame, column: str) -> str:
    """Return `column.*` for a struct column, or the column name otherwise."""
    return (
        f"{column}.*"
        if isinstance(rows.schema[column].dataType, StructType)
        else column
    )
