"""Applying user-defined Python functions to rows, batches, keys and groups.

Data is transferred to Python in Arrow batches. Functions receive plain Python values, with `None`
for null and tuples for structs, and their results must depend only on their arguments.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tarmac.operators.arrays import sum_arrays
from tarmac.operators.counted import CountedValues
from tarmac.operators.groups import sort_aggregate, should_pre_aggregate
from tarmac.runtime import count_input_partitions, get_task_slots

_ROWS_PER_BATCH = 10_000

# Counting after a shuffle needs two hash tables, and partitioning by group skews task sizes. This
# many tasks per input task keeps per-task memory no higher than counting before the shuffle.
_TASKS_PER_INPUT_TASK = 4


def apply_row_udf(func: Callable, columns: Sequence[str], return_type: str) -> Column:
    """Return `func(*columns)` as a column, calling `func` once per distinct input in each batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(rows: pa.Array) -> pa.Array:
        distinct_rows, inverse_indices = _deduplicate_rows(rows)
        results = pa.array(
            [func(*row) for row in _to_python(distinct_rows)], arrow_type
        )
        return results.take(inverse_indices)

    return apply(F.struct(*columns))


def filter_rows(
    df: DataFrame, predicate: Callable, columns: Sequence[str]
) -> DataFrame:
    """Keep rows where `predicate(*columns)` is true. Both `False` and `None` drop the row."""
    return df.where(
        apply_row_udf(lambda *values: bool(predicate(*values)), columns, "boolean")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map `func` over Arrow batches, with each input row in exactly one batch.

    Output columns are matched to `schema` by name and cast to its types.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for result in func(batch):
                yield result.select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    reducer: Callable,
    count_copies: bool = False,
) -> DataFrame:
    """Reduce the non-null values of `column` per key, or globally if `keys` is empty.

    `reducer(a, b)` must be associative and commutative, and must not mutate its arguments. Values
    are combined map-side first, so only one value per task and key is shuffled, and no step holds
    more than a batch of values in memory.

    For low-cardinality columns, set `count_copies` to have Spark count duplicates first. Python
    then reduces n duplicates by repeated doubling, in about log2(n) calls.
    """
    values_df = df.select(*keys, column).where(F.col(column).isNotNull())
    schema = values_df.schema.toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row for batch in batches for row in zip(*map(_to_python, batch.columns))
        )
        groups = groupby(records, key=lambda row: _normalise_key(row[:-2]))
        reduced_rows = (_merge_run(reducer, group) for _, group in groups)
        while chunk := list(islice(reduced_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    def reduce_within_partitions(counts_df: DataFrame) -> DataFrame:
        sorted_df = counts_df.sortWithinPartitions(*keys) if keys else counts_df
        return sorted_df.mapInArrow(reduce_partition, schema)

    if count_copies:
        partial_df = reduce_within_partitions(values_df.groupBy(*keys, column).count())
    else:
        partial_df = reduce_within_partitions(values_df.select("*", F.lit(1)))
    shuffled_df = partial_df.repartition(*keys) if keys else partial_df.repartition(1)
    return reduce_within_partitions(shuffled_df.select("*", F.lit(1)))


def map_reduce(
    df: DataFrame,
    predicate: Callable,
    mapper: Callable,
    reducer: Callable,
    key_type: str,
    value_type: str,
    batched: bool = False,
) -> DataFrame:
    """Filter, map and reduce in one job, returning one row per `key` with its reduced `value`.

    `mapper(*row)` yields key-value pairs for each row that satisfies `predicate(*row)`. If
    `batched`, it receives an Arrow batch of matching rows instead. Pairs are combined map-side per
    batch and then reduced with `reduce_by_key`. Pairs whose value is `None` are skipped.
    """
    schema = StructType.fromDDL(f"key {key_type}, value {value_type}")
    pair_type = pa.struct(to_arrow_schema(schema))

    def filter_and_map(batch: pa.RecordBatch) -> Iterable[tuple]:
        records = list(zip(*map(_to_python, batch.columns)))
        if batched:
            return mapper(
                batch.filter(
                    pa.array([bool(predicate(*row)) for row in records], pa.bool_())
                )
            )
        return chain.from_iterable(mapper(*row) for row in records if predicate(*row))

    def map_and_combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (pair for pair in filter_and_map(batch) if pair[1] is not None)
            while chunk := list(islice(pairs, 10 * _ROWS_PER_BATCH)):
                combined = {}
                for key, value in chunk:
                    existing = combined.get(normalised_key := _normalise_key(key))
                    combined[normalised_key] = key, (
                        reducer(existing[1], value) if existing else value
                    )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(combined.values(), pair_type)
                )

    return reduce_by_key(
        df.mapInArrow(map_and_combine, schema), ["key"], "value", reducer
    )


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: str | Sequence[str],
    func: Callable[[CountedValues], tuple],
    schema: str,
    few_repeats: bool = False,
) -> DataFrame:
    """Apply `func` to the values of each group. It must return a tuple matching `schema`.

    Values come from one column or, if `measures` is a list, are tuples of those columns. They are
    passed as a sequence with one item per row, including nulls and duplicates. The sequence is
    backed by value counts, so memory scales with a group's distinct values, not its row count.
    Groups are converted to Python one at a time; the rest remain in their Arrow batch, whose size
    is capped by `spark.sql.execution.arrow.maxBytesPerBatch`.

    Duplicates are counted in a separate shuffle. With `few_repeats`, an initial scan identifies
    the groups that still need this pre-aggregation, and the rest are shuffled only once. In that
    case `df` must be deterministic, as it is read more than once.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    @F.arrow_udf(spark_schema)
    def apply(groups: pa.Array) -> pa.Array:
        results = [
            func(CountedValues(_iter_python_values(group.values))) for group in groups
        ]
        return pa.array(results, arrow_type)

    value = F.col(measures) if isinstance(measures, str) else F.struct(*measures)

    def collect_value_counts(subset_df: DataFrame) -> DataFrame:
        counts_df = subset_df.groupBy(*keys, value.alias("_value")).agg(
            F.count("*").alias("_copies")
        )
        return sort_aggregate(
            counts_df, keys, _values=F.collect_list(F.struct("_value", "_copies"))
        )

    if few_repeats:
        needs_pre_agg = should_pre_aggregate(
            df, keys, [measures] if isinstance(measures, str) else measures
        )
        n_partitions = max(
            _TASKS_PER_INPUT_TASK * count_input_partitions(df),
            get_task_slots(df.sparkSession),
        )
        shuffled_df = df.where(~needs_pre_agg).repartition(n_partitions, *keys)
        groups_df = collect_value_counts(df.where(needs_pre_agg)).union(
            collect_value_counts(shuffled_df)
        )
    else:
        groups_df = collect_value_counts(df)
    return groups_df.select(*keys, apply("_values").alias("_result")).select(
        *keys, "_result.*"
    )


class IterationResult(NamedTuple):
    """The parameters after an iteration and the L1 norm of their change."""

    number: int
    parameters: np.ndarray
    change: float
    converged: bool


def iterate_until_converged(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    update: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_parameters: Sequence,
    tolerance: float,
    max_rounds: int,
) -> Iterator[IterationResult]:
    """Yield iterations until the L1 parameter change is at most `tolerance`, up to `max_rounds`.

    Each iteration sums `summarise(batch, parameters)` over all batches, then computes the next
    parameters with `update(sums, parameters)`. `summarise` must return the same shape for every
    batch, including an empty one. The input is cached across iterations and recomputed on
    executor loss.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    parameters = np.asarray(initial_parameters, dtype=float)
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(df.schema))
    shape = np.shape(summarise(empty_batch, parameters))
    df = df.select("*").persist()
    try:
        for iteration in range(1, max_rounds + 1):
            sums = sum_arrays(
                df, lambda batch: np.asarray(summarise(batch, parameters)), shape
            )
            previous_parameters = parameters
            parameters = np.array(update(sums, parameters.copy()), dtype=float)
            change = float(np.abs(parameters - previous_parameters).sum())
            yield IterationResult(iteration, parameters, change, change <= tolerance)
            if change <= tolerance:
                break
    finally:
        df.unpersist()


def _normalise_key(key: object) -> Hashable:
    """Return a hashable key that follows Spark's equality semantics, where NaN equals NaN."""
    if isinstance(key, (tuple, list)):
        return tuple(map(_normalise_key, key))
    if isinstance(key, dict):
        return _normalise_key(list(key.items()))
    return key if key == key else "NaN"


def _merge_run(reducer: Callable, group: Iterator[tuple]) -> tuple:
    """Reduce `(*keys, value, count)` rows that share the same keys to one `(*keys, value)` row."""
    first_row = next(group)
    values = (_merge_copies(reducer, *row[-2:]) for row in chain([first_row], group))
    return (*first_row[:-2], reduce(reducer, values))


def _merge_copies(reducer: Callable, value: object, count: int) -> object:
    result = value
    for bit in f"{count:b}"[1:]:
        result = reducer(result, result)
        if bit == "1":
            result = reducer(result, value)
    return result


def _deduplicate_rows(rows: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the distinct rows and the index of each input row among them.

    Deduplication is skipped if any column is floating-point or nested, as equality is not
    straightforward for those types.
    """
    columns = rows.flatten()
    if any(pa.types.is_floating(c.type) or pa.types.is_nested(c.type) for c in columns):
        return rows, np.arange(len(rows))
    inverse_indices = np.zeros(len(rows), dtype=np.int64)
    for column in columns:
        inverse_indices = _dictionary_encode(
            pa.array(inverse_indices * len(rows) + _dictionary_encode(column))
        )
    distinct_indices = np.zeros(inverse_indices.max(initial=-1) + 1, dtype=np.int64)
    distinct_indices[inverse_indices] = np.arange(len(rows))
    return rows.take(distinct_indices), inverse_indices


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _to_python(values: pa.Array) -> list:
    if not pa.types.is_struct(values.type):
        return values.to_pylist()
    tuples = list(zip(*map(_to_python, values.flatten())))
    if values.null_count:
        return [
            row if is_valid else None
            for row, is_valid in zip(tuples, values.is_valid().to_pylist())
        ]
    return tuples


def _iter_python_values(values: pa.Array) -> Iterator:
    """Apply `_to_python` one slice at a time, as Python objects use far more memory than Arrow."""
    for start in range(0, len(values), _ROWS_PER_BATCH):
        yield from _to_python(values.slice(start, _ROWS_PER_BATCH))
