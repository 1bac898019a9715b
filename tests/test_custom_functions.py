"""Tests for running user-defined functions in place of the defaults."""

import math
import statistics
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tarmac.operators import custom
from tarmac.operators.counted import CountedValues, median_from_counts
from tarmac.plans import user_functions, user_functions_sql
from tarmac.runtime import create_local_df
from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    recording_stages,
    collect_rows,
    settings,
    count_shuffled_rows,
)
from tests.made_up import HEADER, make_flight, line

ROWS = [
    ("a", 12),
    ("a", 18),
    ("a", 18),
    ("", 2**62 + 1),
    (None, 5),
    (None, 35),
    ("b", None),
]


@pytest.fixture(params=[2, 10_000], ids=["tiny batches", "one batch"])
def rows(spark, request):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield create_local_df(spark, ROWS, "key string, value long").repartition(2)


def test_row_udf_receives_native_python_values(rows):
    repr_col = custom.apply_row_udf(
        lambda *values: repr(values), ["key", "value"], "string"
    )
    assert_same_rows(rows.select("*", repr_col), [(*row, repr(row)) for row in ROWS])


def test_row_udf_distinguishes_signed_zeros_nan_and_null(spark):
    df = create_local_df(
        spark, [(0.0,), (-0.0,), (math.nan,), (None,)], "x double"
    ).coalesce(1)
    result_df = df.select(custom.apply_row_udf(repr, ["x"], "string"))
    assert collect_rows(result_df) == [("0.0",), ("-0.0",), ("nan",), ("None",)]


def test_filter_drops_rows_when_predicate_is_false_or_null(rows):
    filtered_df = custom.filter_rows(
        rows, lambda value: value and value % 2 == 0, ["value"]
    )
    assert_same_rows(filtered_df, ROWS[:3])


def test_batch_udf_can_yield_any_number_of_rows(rows):
    def duplicate_large_values(batch):
        filtered = batch.filter(pc.greater(batch["value"], 20))
        yield from [
            pa.record_batch({"spare": filtered["key"], "value": filtered["value"]})
        ] * 2

    result_df = custom.map_batches(rows, duplicate_large_values, "value long")
    assert_same_rows(result_df, [(35,), (2**62 + 1,)] * 2)


@pytest.mark.parametrize("count_copies", [False, True])
def test_reduce_with_and_without_keys(rows, count_copies):
    by_key_df = custom.reduce_by_key(rows, ["key"], "value", math.gcd, count_copies)
    assert_same_rows(by_key_df, [("a", 6), ("", 2**62 + 1), (None, 5)])
    total_df = custom.reduce_by_key(rows, [], "value", lambda a, b: a + b, count_copies)
    assert collect_rows(total_df) == [(2**62 + 89,)]


def test_reduce_of_only_nulls_returns_no_rows(rows):
    assert custom.reduce_by_key(rows.filter("key = 'b'"), [], "value", max).count() == 0


def test_reduce_merges_vectors_for_hot_key(spark):
    vectors_df = spark.range(100_003, numPartitions=6).selectExpr(
        "array(1, id % 2) AS v"
    )
    total_df = custom.reduce_by_key(
        vectors_df, [], "v", lambda a, b: [*map(sum, zip(a, b))], True
    )
    assert collect_rows(total_df) == [([100_003, 50_001],)]


def test_group_udf_receives_all_group_values(rows):
    def describe(values: CountedValues) -> tuple:
        return len(values), sorted(map(str, values))

    result_df = custom.apply_to_groups(
        rows, ["key"], "value", describe, "n int, seen array<string>"
    )
    assert_same_rows(
        result_df,
        [
            ("a", 3, ["12", "18", "18"]),
            ("", 1, [str(2**62 + 1)]),
            (None, 2, ["35", "5"]),
            ("b", 1, ["None"]),
        ],
    )


def test_group_udf_receives_duplicate_values(spark, tmp_path):
    records = [make_flight(arr_delay=delay) for delay in (1, 1, 1, 1, 5, 100)]
    result_df = user_functions.user_group_function(
        spark,
        made_up.write_tables(tmp_path, flight_records=records),
        lambda values: (len(values), sum(values), statistics.median(values)),
        "n int, total int, median double",
        keys=["origin"],
    )
    assert collect_rows(result_df) == [("SFO", 6, 109, 1.0)]


def test_counted_values_support_list_operations_without_materializing():
    values = CountedValues([(7, 10**12), (None, 2), (3, 1)])
    assert (
        len(values) == 10**12 + 3
        and values[-4:] == [7, None, None, 3]
        and values[5] == 7
    )
    assert values.count(None) == 2 and 3 in values and 4 not in values
    assert median_from_counts(values.counts.items()) == 7
    with pytest.raises(IndexError):
        values[len(values)]


def test_group_udf_accepts_mixed_array_and_scalar_columns(spark):
    records = [(1, [1, 2], 5), (1, [1, 2], 5), (1, [], 7)]
    df = create_local_df(spark, records, "k int, a array<int>, b int")

    def sum_pairs(pairs: CountedValues) -> tuple:
        return (sum(sum(array) + scalar for array, scalar in pairs),)

    assert collect_rows(
        custom.apply_to_groups(df, ["k"], ["a", "b"], sum_pairs, "n int")
    ) == [(1, 23)]


def test_groups_in_batch_are_converted_to_python_lazily(spark):
    n_groups, group_size = 201, 500
    df = spark.range(n_groups * group_size).selectExpr(
        f"id % {n_groups} AS k", "id AS a", "-id AS b"
    )

    def measure_allocations(pairs: CountedValues) -> tuple:
        return len(pairs), sys.getallocatedblocks()

    # Send one worker a multi-group batch and a single-group batch to compare their memory usage.
    two_batch_conf = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": n_groups - 1,
    }
    with settings(spark, two_batch_conf):
        result_df = custom.apply_to_groups(
            df, ["k"], ["a", "b"], measure_allocations, "n int, live long"
        )
        _, group_sizes, allocated_blocks = zip(*collect_rows(result_df))
    assert group_sizes == (group_size,) * n_groups
    assert max(allocated_blocks) - min(allocated_blocks) < 50 * group_size


def test_group_udf_receives_complete_groups_when_cardinality_is_skewed(spark):
    records = [(0, n, None if n % 7 == 0 else -n) for n in range(25_001)] * 2
    records += [(key, None, key) for key in range(1, 20)]
    df = create_local_df(spark, records, "k int, a int, b int")

    def collect_pairs(pairs: CountedValues) -> tuple:
        return (list(pairs),)

    result_df = custom.apply_to_groups(
        df, ["k"], ["a", "b"], collect_pairs, "seen array<array<int>>"
    )
    actual = [(key, *pair) for key, pairs in collect_rows(result_df) for pair in pairs]
    assert result_df.count() == 20
    assert_same_rows(actual, records)


@pytest.mark.parametrize("copies", [0, 30_000], ids=["even", "one dominant route"])
def test_delay_pairs_are_shuffled_once(spark, tmp_path, copies):
    n_routes, n_flights = 3001, 60_000
    flights_df = spark.range(n_flights + copies).selectExpr(
        "id", f"IF(id < {n_flights}, id, 0) AS n"
    )
    flights_df.selectExpr(
        *("'Q7' AS unique_carrier", "1 AS month", "'SFO' AS origin"),
        f"string(nullif(n % {n_routes}, 0)) AS dest",
        *("int(nullif(n % 17, 0)) AS arr_delay", "int(nullif(id % 3, 0)) AS dep_delay"),
    ).write.parquet(str(tmp_path / "flight_records.parquet"))
    result_df = user_functions.user_group_measures(spark, str(tmp_path))
    with recording_stages(spark) as stages:
        actual = result_df.toArrow()
    shuffle_bytes = [stage.shuffleWriteBytes() for stage in stages]
    assert max(shuffle_bytes) > 0.9 * sum(shuffle_bytes)
    assert count_shuffled_rows(stages) < 1.1 * n_flights
    assert_matches_sql(
        actual, str(tmp_path), user_functions_sql.MEDIAN_DELAYS_AND_GAINS
    )


def test_duplicates_are_preaggregated_despite_few_repeats_hint(spark):
    df = spark.range(200_000, numPartitions=2).selectExpr(
        "id % 1001 AS k", "id % 2 AS a"
    )

    def count_values(values: CountedValues) -> tuple:
        return (len(values),)

    with recording_stages(spark) as stages:
        result_df = custom.apply_to_groups(
            df, ["k"], "a", count_values, "n int", few_repeats=True
        )
        assert get_query_plan(result_df, "simple").count("Range") == 1
        assert sum(n for _, n in collect_rows(result_df)) == 200_000
    assert count_shuffled_rows(stages) < 10_000


@pytest.mark.parametrize("n_rows", [0, 6000])
@pytest.mark.parametrize("keys", [["text", "number"], []])
def test_few_repeats_hint_does_not_change_edge_case_results(spark, keys, n_rows):
    df = spark.range(n_rows).selectExpr(
        "string(nullif(id % 1001, 0)) AS text",
        "array(double('NaN'), 0D, -0D, NULL)[int(id % 4)] AS number",
        "array(nullif(id % 5, 0)) AS a",
        "IF(id % 3 = 0, NULL, map(1, id)) AS b",
    )
    df = df.union(df.filter("b IS NULL"))

    def format_pairs(pairs: CountedValues) -> tuple:
        return (sorted(map(repr, pairs)),)

    result_df, expected_df = (
        custom.apply_to_groups(
            df, keys, ["a", "b"], format_pairs, "seen array<string>", few_repeats
        )
        for few_repeats in (True, False)
    )
    assert sorted(map(repr, collect_rows(result_df))) == sorted(
        map(repr, collect_rows(expected_df))
    )


def test_reduce_normalizes_nan_and_signed_zero_keys(spark):
    df = create_local_df(
        spark, [(math.nan, 1)] * 4 + [(0.0, 1), (-0.0, 1)], "key double, n int"
    )
    reduced_df = custom.reduce_by_key(df, ["key"], "n", lambda a, b: a + b)
    assert_same_rows(reduced_df.selectExpr("isnan(key)", "n"), [(True, 4), (False, 2)])


def test_reduce_and_batch_jobs_accept_custom_functions_and_columns(spark, tmp_path):
    records = [
        make_flight(distance=12),
        make_flight(distance=18),
        make_flight(distance=8, origin="QZX"),
    ]
    source = made_up.write_tables(tmp_path, flight_records=records)
    reduced_df = user_functions.user_keyed_reduce(
        spark, source, math.gcd, value="distance", keys=["origin"], scope="port"
    )
    assert_same_rows(
        reduced_df, [("port", "SFO", 6), ("port", "QZX", 8), ("all", None, 2)]
    )

    def lowercase_origins(batch):
        yield pa.record_batch({"code": pc.utf8_lower(batch["origin"])})

    codes_df = user_functions.user_batch_function(
        spark, source, lowercase_origins, "code string", columns=["origin"]
    )
    assert_same_rows(codes_df, [("sfo",), ("sfo",), ("qzx",)])


def test_map_reduce_reads_compressed_text_and_writes_output(spark, tmp_path):
    lines = [HEADER, line(arr_delay=4, dep_delay=None), line(dep_delay=2)]
    source = made_up.write_text_files(tmp_path / "in", {"a.csv.bz2": lines})
    user_functions.user_line_map_reduce(spark, source, output=str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(stored_df, [("SFO", 2, 0, 2, 0), ("QZX", 0, 2, 0, 4)])


def test_map_reduce_processes_table_columns_in_batches(spark, tmp_path):
    records = [make_flight(month=month, distance=10 * month) for month in (1, 1, 2, 12)]
    result_df = user_functions.user_line_map_reduce(
        spark,
        made_up.write_tables(tmp_path, flight_records=records),
        test=lambda month, _: month < 12,
        mapper=lambda batch: zip(*batch.to_pydict().values()),
        merge=lambda a, b: a + b,
        key_type="int",
        value_type="long",
        batched=True,
        table="flight_records",
        columns=["month", "distance"],
    )
    assert_same_rows(result_df, [(1, 20), (2, 20)])


def test_iterative_fit_matches_numpy_reference(spark, tables):
    delays = [
        record["dep_delay"] for record in made_up.read_rows(tables, "flight_records")
    ]
    x = np.array([delay for delay in delays if delay is not None], dtype=float)[:, None]
    weight, mean, sd = np.array([[0.5, 0.5], [0, 30], [5, 30]])
    for _ in range(3):
        log_probs = np.log(weight / sd) - ((x - mean) / sd) ** 2 / 2
        posteriors = np.exp(log_probs - np.logaddexp(*log_probs.T)[:, None])
        weight = posteriors.mean(axis=0)
        mean = (posteriors * x).sum(axis=0) / posteriors.sum(axis=0)
        sd = np.sqrt(
            (posteriors * (x - mean) ** 2).sum(axis=0) / posteriors.sum(axis=0)
        ).clip(1)
    components = enumerate(np.c_[weight, mean, sd].tolist(), 1)
    expected = [
        (component_id, *params, len(x), 3, False) for component_id, params in components
    ]
    assert_same_rows(
        user_functions.user_iterative_fit(spark, tables, max_rounds=3), expected, 1e-7
    )


def test_iterative_fit_accepts_custom_estimator_and_stops_on_convergence(
    spark, tmp_path
):
    records = [make_flight(distance=miles) for miles in (2, 6, None)]
    source = made_up.write_tables(tmp_path, flight_records=records)
    fit_df = user_functions.user_iterative_fit(
        spark,
        source,
        summarise=lambda batch, mean: [(np.asarray(batch[0]) - mean).sum(), len(batch)],
        update=lambda sums, mean: mean + sums[0] / sums[1],
        start=[0],
        names=["mean"],
        columns=["distance"],
    )
    assert collect_rows(fit_df) == [(1, 4.0, 2, 2, True)]


def test_iterative_fit_raises_on_empty_input(spark, empty_tables):
    with pytest.raises(ValueError, match="no flight has a value of dep_delay"):
        user_functions.user_iterative_fit(spark, empty_tables)


def test_jobs_accept_custom_functions(spark, tmp_path):
    records = [
        make_flight(dep_time=735, arr_delay=3),
        make_flight(day_of_week=6, arr_delay=9),
    ]
    source = made_up.write_tables(tmp_path, flight_records=records)
    strings_df = user_functions.user_row_function(spark, source, str, "string")
    assert {row.dep_minute for row in strings_df.collect()} == {"735", "None"}
    assert (
        user_functions.user_row_predicate(
            spark, source, lambda *date_parts: date_parts[3] < 6
        ).count()
        == 1
    )
    spans_df = user_functions.user_group_function(
        spark, source, lambda delays: (max(delays) - min(delays),), "span int"
    )
    assert spans_df.first().span == 6
