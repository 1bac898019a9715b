"""Test top-N, value list, lookup join and upsert operators, with a focus on skewed keys."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators.groups import (
    top_n_per_group,
    max_per_group,
    list_values,
    paginate_values,
    should_pre_aggregate,
)
from tarmac.operators.joins import join_lookup
from tarmac.operators.upsert import upsert
from tarmac.runtime import create_local_df
from tests.comparing import assert_same_rows, get_query_plan, collect_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have a null key."""
    key = F.when(F.col("id") % 3 > 0, (F.col("id") % 1000).cast("string"))
    return spark.range(60_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    rows = [
        (None, "none"),
        ("1", "again"),
        *((str(key), f"name {key}") for key in range(500)),
    ]
    return create_local_df(spark, rows, "key string, name string")


def test_should_pre_aggregate_selects_only_repeated_or_hot_keys(skewed):
    df = skewed.withColumn("same", F.lit(1)).coalesce(2)
    assert df.filter(should_pre_aggregate(df, ["key"], ["same"])).count() == 60_000
    hot_key_df = df.filter(should_pre_aggregate(df, ["key"], ["id"]))
    assert hot_key_df.filter(F.isnull("key")).count() == 20_000
    assert hot_key_df.count() < 22_000


def test_max_per_group_handles_null_keys_and_values(skewed):
    df = skewed.selectExpr(
        "key",
        "nullif(id % 29, 0) AS step",
        "nullif(id % 7, 6) AS a",
        "IF(id > 99, -id, NULL) AS b",
    )
    expected_df = df.groupBy("key", "step").max("a", "b")
    assert_same_rows(max_per_group(df, ["key"], ["step"], ["a", "b"]), expected_df)


@pytest.mark.parametrize("count", [1, 7, 1500])
def test_top_n_per_group(skewed, count):
    ids_by_key = {}
    for row_id, key in sorted(collect_rows(skewed), reverse=True):
        ids_by_key.setdefault(key, []).append(row_id)
    expected = [
        (row_id, key, rank)
        for key, row_ids in ids_by_key.items()
        for rank, row_id in enumerate(row_ids[:count], 1)
    ]
    assert_same_rows(top_n_per_group(skewed, ["key"], [F.desc("id")], count), expected)


def test_list_values_sorts_numerically_with_nulls_first(spark):
    pairs = [(12, 9), (2, 0), (None, None), (-4, 0), (12, None), (2, 0)]
    df = create_local_df(
        spark, [("k", *pair) for pair in pairs], "key string, a int, b int"
    )
    actual_df = list_values(df, ["key"], ["a", "b"])
    assert collect_rows(actual_df) == [("k", 6, "NA:NA,-4:0,2:0,2:0,12:NA,12:9")]


def test_list_values_raises_instead_of_truncating_oversized_list(skewed, monkeypatch):
    monkeypatch.setattr("tarmac.operators.groups._MAX_TEXT_BYTES", 10_000)
    with pytest.raises(Exception, match="list them in pages"):
        list_values(skewed, ["key"], ["id"]).collect()


@pytest.mark.parametrize("page_size", [7, 5000])
def test_concatenated_pages_match_full_list(skewed, page_size):
    df = skewed.withColumn("value", F.col("id") % 11)
    pages_by_key = {}
    for key, page, n, text in collect_rows(
        paginate_values(df, ["key"], ["value"], page_size)
    ):
        assert n == len(text.split(",")) <= page_size
        pages_by_key.setdefault(key, {})[page] = text
    concatenated = [
        (key, ",".join(pages[page] for page in range(len(pages))))
        for key, pages in pages_by_key.items()
    ]
    assert_same_rows(concatenated, list_values(df, ["key"], ["value"]).drop("n"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [1000, 10**6])
def test_join_lookup_matches_null_safe_join(skewed, lookup, how, limit):
    expected_df = skewed.join(
        lookup.toDF("twin", "name"), F.expr("key <=> twin"), how
    ).drop("twin")
    assert_same_rows(join_lookup(skewed, lookup, ["key"], how, limit), expected_df)


def test_small_lookup_uses_broadcast_join_without_shuffle(skewed, lookup):
    plan = get_query_plan(join_lookup(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_uses_sort_merge_join_and_splits_hot_key(spark, skewed, lookup):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(skewed, lookup, ["key"], max_broadcast_bytes=1000)
        assert "SortMergeJoin" in get_query_plan(joined_df)
        key_partitions = collect_rows(joined_df.select("key", F.spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key is None}) > 1
    )


def test_join_lookup_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        join_lookup(skewed, lookup, ["key"], "full")


def test_upsert_updates_inserts_and_ignores_stale_versions(spark):
    schema = "key string, value string, version int"
    existing = [
        ("a", "old", None),
        ("a", "twin", None),
        ("b", "newer", 5),
        *[("c", "kept", None)] * 2,
    ]
    updates = [
        ("a", "first", 1),
        *[("a", "second", 2)] * 2,
        ("b", "stale", 4),
        ("d", "added", 1),
    ]
    actual_df = upsert(
        create_local_df(spark, existing, schema),
        create_local_df(spark, updates, schema),
        ["key"],
        ["version"],
    )
    values = sorted(row.value for row in actual_df.collect())
    assert values == ["added", "kept", "kept", "newer", "second"]
