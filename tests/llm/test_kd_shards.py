"""Tests for k-d tree sharding: balanced byte sizes, compact bounding boxes and contiguous slots."""

import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import jobs
from tarmac.llm.kd_shards import fit_kd_tree, with_slots, write_shards
from tarmac.llm.selection import CutSearch, find_weighted_cuts
from tarmac.runtime import create_local_df
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpora import add_conflicting_columns, write_corpus
from tests.made_up import read_rows


def test_weighted_cuts_are_closest_to_target_weights(spark):
    rng = np.random.default_rng(0)
    keys = np.r_[rng.standard_cauchy(3000) ** 3, [1.0] * 1500]
    weights = rng.integers(1, 50, len(keys))
    targets = [fraction * weights.sum() for fraction in (0, 0.2, 0.6, 0.999, 1)]
    rows = [
        (g, *point) for g in range(5) for point in zip(keys.tolist(), weights.tolist())
    ]
    points = create_local_df(spark, rows, "group int, key double, weight long")
    cuts = find_weighted_cuts(
        points, {g: CutSearch(min(keys), max(keys), w) for g, w in enumerate(targets)}
    )

    cumulative_weights = np.array(
        [weights[keys < cut].sum() for cut in [*np.unique(keys), np.inf]]
    )
    for group, target in enumerate(targets):
        assert (
            abs(weights[keys < cuts[group]].sum() - target)
            == np.abs(cumulative_weights - target).min()
        )


def test_partitions_grid_into_quadrants(spark, tmp_path):
    grid = add_conflicting_columns(
        spark.range(400).selectExpr("id AS n", "id % 20 AS x", "id DIV 20 AS y")
    )
    dimensions = {"x": F.col("x"), "y": F.col("y") * 1000}
    tree = fit_kd_tree(grid, dimensions, F.lit(10), ["n"], target_bytes=1000)
    assigned_rows = with_slots(tree.assign(grid), ["n"]).collect()
    assert all(row.shard == 2 * (row.x // 10) + row.y // 10 for row in assigned_rows)
    assert all(
        row.slot == row.y % 10 * 10 + row.x % 10 and row.weight == "mine"
        for row in assigned_rows
    )
    assert not re.search(
        "Python|NestedLoop|Exchange hash", get_query_plan(tree.assign(grid), "simple")
    )
    write_shards(grid, tree, str(tmp_path / "out"))
    last_shard = spark.read.parquet(str(tmp_path / "out" / "shard=3"))
    assert_same_rows(last_shard, grid.filter("x >= 10 AND y >= 10").drop("shard"))


def test_balances_shards_with_skewed_and_edge_case_rows(spark, tmp_path):
    docs = [(n, "the same text", "th", "hub") for n in range(600)]
    docs += [(None, None, None, None), (-1, "", "", ""), *[(-2, "é😀", "ka", None)] * 2]
    result = jobs.kd_tree_shards(
        spark, write_corpus(tmp_path, docs), shards=3
    ).toArrow()
    encoded = [(doc[0], (doc[1] or "").encode()) for doc in docs]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(result.select([0, 1, 2]), expected)
    assert np.ptp(np.bincount(result["shard"], result["size"], minlength=3)) <= 2 * 28


@pytest.mark.parametrize("texts", [[], ["x" * 2_000_000, "short"]])
def test_fewer_rows_than_shards(spark, tmp_path, texts):
    source = write_corpus(
        tmp_path, [(n, text, "th", "a") for n, text in enumerate(texts)]
    )
    result = collect_rows(
        jobs.kd_tree_shards(spark, source, shards=3).select("shard", "slot")
    )
    assert len(set(result)) == len(texts) and all(0 <= shard < 3 for shard, _ in result)


def test_job_produces_balanced_shards(spark, sample_tables):
    result = jobs.kd_tree_shards(spark, sample_tables).collect()
    rows_by_shard = defaultdict(list)
    for row in sorted(result):
        rows_by_shard[row.shard].append(row)
    assert len(result) == len(read_rows(sample_tables, "documents"))
    assert sorted(rows_by_shard) == list(range(24))
    mean_shard_size = sum(row.size for row in result) / 24
    max_row_size = max(row.size for row in result)
    for rows in rows_by_shard.values():
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert abs(sum(row.size for row in rows) - mean_shard_size) <= max_row_size
