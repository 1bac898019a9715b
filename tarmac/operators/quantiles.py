"""Medians and quantiles for groups of any size.

A quantile is the value at position q * (n - 1) in ascending order, linearly interpolated between
adjacent values. Groups are never collected in full. Three strategies are available:

* `exact_quantiles` uses cumulative value counts. It takes one pass and suits low-cardinality
  measures, such as whole minutes.
* `continuous_quantiles` builds a histogram and refines the ranges containing the target positions.
  It takes two passes or a few more, and suits high-cardinality measures.
* `approximate_quantiles` merges sketches. It takes one pass for any measure, but is not exact.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.functions.columns import hash_keys
from tarmac.functions.numbers import finite_or_null, round_to_significant_bits
from tarmac.operators.groups import sort_aggregate
from tarmac.operators.joins import join_lookup
from tarmac.runtime import checkpoint, observe

# Maximum number of values in a range that a single task will sort.
MAX_SORTED_VALUES = 500_000

# The first pass buckets values by their most significant bits; later passes use equal-width splits.
_INITIAL_RANGE_BITS = 5
_RANGES_PER_SPLIT = 2**14

# A sketch of size k bounds all rank errors at about 2.8 / k with 99% confidence. Sketches are sized
# at about three times that requirement so the bound holds across millions of groups.
_SKETCH_SIZE_TIMES_ERROR = 8
_MAX_SKETCH_SIZE = 65_535

# Number of salt buckets in which a key's sketches are merged in parallel before the final merge.
_MERGE_GROUPS = 64


class Quantile(NamedTuple):
    """A quantile `q` to compute for a column. Defaults to the median."""

    column: str
    q: float = 0.5


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Return the row count `n`, non-null counts `n_<column>` and exact quantiles per key.

    Nulls are ignored per column, and groups with no values are retained with null quantiles. A
    task processes one row per distinct value in a group, regardless of the group's row count.
    """
    columns = _get_quantile_columns(quantiles)
    value = F.col("_value")
    window = Window.partitionBy("_hash", *keys).orderBy(value)
    window_exprs = {}
    for name in columns:
        non_null_count = F.when(value.isNotNull(), F.col(name)).otherwise(0)
        window_exprs[f"_through_{name}"] = F.sum(non_null_count).over(
            _cumulative_frame(window)
        )
        window_exprs[f"n_{name}"] = F.sum(non_null_count).over(_unbounded_frame(window))
    count_exprs = [F.max(f"n_{name}").alias(f"n_{name}") for name in columns]
    quantile_exprs = [
        _interpolate(value, F.col(f"_through_{name}"), F.col(f"n_{name}"), q).alias(
            alias
        )
        for alias, (name, q) in quantiles.items()
    ]
    return (
        _count_values(df, keys, columns)
        .withColumn("_hash", hash_keys(keys))
        .withColumns(window_exprs)
        .groupBy("_hash", *keys)
        .agg(F.sum(columns[0]).alias("n"), *count_exprs, *quantile_exprs)
        .drop("_hash")
    )


def continuous_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    max_sorted: int = MAX_SORTED_VALUES,
    copies: str | None = None,
) -> DataFrame:
    """Return the count `n`, `mean` and exact quantiles of the finite values of `column` per key.

    Each pass shuffles only per-range counts. A range is sorted once it contains at most
    `max_sorted` values, and is split again otherwise. `copies` optionally names a frequency weight
    column giving the number of identical rows that each row represents.
    """
    _validate_fractions(quantiles.values())
    value = F.col("_value")
    finite_value = finite_or_null(F.col(column).cast("double")).alias("_value")
    values_df = df.select(
        *keys, finite_value, (F.col(copies) if copies else F.lit(1)).alias("_copies")
    )
    values_df = values_df.withColumn(
        "_range", round_to_significant_bits(value, _INITIAL_RANGE_BITS)
    )
    has_quantile = _contains_quantile_position(quantiles.values())
    needs_split = F.coalesce(F.col("_low") < F.col("_high"), F.lit(False))

    ranges_df = _build_initial_ranges(values_df, keys).filter(has_quantile)
    while True:
        ranges_df, metrics = observe(
            ranges_df, fullest=F.max(F.when(needs_split, F.col("_size")))
        )
        ranges_df = checkpoint(ranges_df)
        max_range_size = metrics["fullest"]
        if max_range_size:
            subranges_df = _split_ranges(
                values_df, ranges_df.filter(needs_split), keys, max_sorted
            )
            ranges_df = ranges_df.filter(~needs_split).unionByName(
                subranges_df.filter(has_quantile)
            )
        if max_range_size <= max_sorted:
            break

    interpolation_args = (F.col("_low"), F.col("_through"), F.col("n"))
    return ranges_df.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        *[
            _interpolate(*interpolation_args, q).alias(name)
            for name, q in quantiles.items()
        ],
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    rank_error: float,
    n_salts: int = _MERGE_GROUPS,
) -> DataFrame:
    """Return the non-null counts `n_<column>` and approximate quantiles per key.

    The normalised rank error is at most `rank_error`; within that bound, results can vary between
    runs. Each task emits one KLL sketch (Karnin, Lang and Liberty, 2016) per key and column.
    Sketches are merged in `n_salts` parallel buckets before the final merge.
    """
    if not _SKETCH_SIZE_TIMES_ERROR / _MAX_SKETCH_SIZE <= rank_error <= 1:
        raise ValueError(
            f"no sketch has a rank error of {rank_error}; use exact quantiles"
        )
    sketch_size = math.ceil(_SKETCH_SIZE_TIMES_ERROR / rank_error)
    columns = _get_quantile_columns(quantiles)
    sketches = {
        name: F.kll_sketch_agg_double(F.col(name).cast("double"), sketch_size)
        for name in columns
    }
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    partial_df = sort_aggregate(salted_df, [*keys, "_salt"], **sketches)
    merge_exprs = {name: F.kll_merge_agg_double(name, sketch_size) for name in columns}

    count_exprs = [
        F.kll_sketch_get_n_double(name).alias(f"n_{name}") for name in columns
    ]
    estimates = [
        _estimate_quantile(*quantile).alias(alias)
        for alias, quantile in quantiles.items()
    ]
    return sort_aggregate(partial_df, keys, **merge_exprs).select(
        *keys, *count_exprs, *estimates
    )


def _estimate_quantile(sketch_col: str, q: float) -> Column:
    has_values = F.kll_sketch_get_n_double(sketch_col) > 0
    return F.when(
        has_values, F.kll_sketch_get_quantile_double(sketch_col, F.lit(float(q)))
    )


def _count_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each `_value`, including null, in each column per key."""
    if len(columns) == 1:
        (name,) = columns
        return df.groupBy(*keys, F.col(name).alias("_value")).agg(
            F.count("*").alias(name)
        )
    unpivoted_df = df.select(
        *keys, F.posexplode(F.array(*columns)).alias("_column", "_value")
    )
    count_exprs = [
        F.count_if(F.col("_column") == i).alias(name) for i, name in enumerate(columns)
    ]
    return unpivoted_df.groupBy(*keys, "_value").agg(*count_exprs)


def _build_initial_ranges(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each range's bounds, size and cumulative count within its group (`_through`)."""
    window = Window.partitionBy(*keys).orderBy("_low")
    n = F.sum("_size").over(_unbounded_frame(window))
    return (
        values_df.groupBy(*keys, "_range")
        .agg(
            *_range_aggregates(),
            F.sum(F.col("_value") * F.col("_copies")).alias("_total"),
        )
        .withColumns(
            {
                "_through": F.sum("_size").over(_cumulative_frame(window)),
                "n": n,
                "mean": F.try_divide(F.sum("_total").over(_unbounded_frame(window)), n),
            }
        )
        .drop("_total")
    )


def _split_ranges(
    values_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], max_sorted: int
) -> DataFrame:
    """Split small ranges into their distinct values and large ones into equal-width subranges."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    in_range_df = join_lookup(values_df, ranges_df, [*keys, "_range"], "inner").filter(
        value.between(low, high)
    )
    bucket = F.floor((value - low) / (high - low) * _RANGES_PER_SPLIT)
    subrange = (
        F.when(F.col("_size") <= max_sorted, value).otherwise(bucket).alias("_piece")
    )
    preceding_count = (F.col("_through") - F.col("_size")).alias("_before")
    window = Window.partitionBy(*keys, "_before").orderBy("_low")
    return (
        in_range_df.groupBy(*keys, "_range", "n", "mean", preceding_count, subrange)
        .agg(*_range_aggregates())
        .withColumn(
            "_through",
            F.col("_before") + F.sum("_size").over(_cumulative_frame(window)),
        )
        .drop("_before", "_piece")
    )


def _range_aggregates() -> list[Column]:
    return [
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.sum(F.nvl2("_value", "_copies", F.lit(0))).alias("_size"),
    ]


def _contains_quantile_position(fractions: Iterable[float]) -> Column:
    """Match ranges containing a rank needed for interpolation, and groups with no values."""
    n = F.col("n")
    cumulative_count = F.col("_through")
    conditions = [
        (F.floor(q * (n - 1)) < cumulative_count)
        & (F.ceil(q * (n - 1)) >= cumulative_count - F.col("_size"))
        for q in fractions
    ]
    return reduce(or_, conditions, n == 0)


def _interpolate(
    value: Column, cumulative_count: Column, n: Column, q: float
) -> Column:
    """Return an aggregate that interpolates quantile `q` from values and cumulative counts."""
    position = float(q) * (n - 1)
    lower = F.min(F.when(cumulative_count > F.floor(position), value)).cast("double")
    upper = F.min(F.when(cumulative_count > F.ceil(position), value)).cast("double")
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _get_quantile_columns(quantiles: Mapping[str, Quantile]) -> list[str]:
    _validate_fractions(quantile.q for quantile in quantiles.values())
    return list(dict.fromkeys(quantile.column for quantile in quantiles.values()))


def _validate_fractions(fractions: Iterable[float]) -> None:
    if not all(0 <= q <= 1 for q in fractions):
        raise ValueError("quantiles lie between 0 and 1")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
