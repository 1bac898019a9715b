"""Tests for the hash-prefix forest and the bit-sliced index against brute-force search."""

import math

import numpy as np
import pytest

from tarmac.llm import jobs, jobs_sql
from tarmac.llm.bit_slices import build_bit_slices, search_bit_slices
from tarmac.llm.prefix_forest import build_forest, search_forest
from tarmac.runtime import create_local_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"

# Coarsely quantised components produce many ties. Only vectors of the same dimension are compared.
VALID_VECTORS = dict(
    enumerate((np.random.default_rng(0).integers(-6, 7, (150, 3)) / 4 + 0.001).tolist())
)
VALID_VECTORS |= dict.fromkeys(range(150, 230), VALID_VECTORS[0])
VALID_VECTORS |= {-7: [4000.0, -9000.5, 1e-9], 300: [1.0], 301: [-2.0], 302: [1.0, 2.0]}
ZERO_VECTORS = {400: [0.0, 0.0, 0.0], 401: [], 402: []}
EDGE_CASE_ROWS = [
    *(VALID_VECTORS | ZERO_VECTORS).items(),
    (5, VALID_VECTORS[5]),
    (None, [1.0, 1.0, 1.0]),
    (500, None),
    *(
        (501 + n, [1.0, invalid, 1.0])
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ),
]


def find_top_k_by_brute_force(
    vectors: dict, score_fn, k: int, sign: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in vectors.items():
        candidate_ids = (
            n
            for n, vector in vectors.items()
            if n != query_id and len(vector) == len(query)
        )
        top_k = sorted((sign * score_fn(query, vectors[n]), n) for n in candidate_ids)[
            :k
        ]
        neighbours += [
            (query_id, rank, n, sign * value)
            for rank, (value, n) in enumerate(top_k, 1)
        ]
    return neighbours


def test_forest_search_is_exact_at_full_recall(spark):
    def euclidean_distance(a, b):
        return math.sqrt(((np.array(b) - a) ** 2).sum())

    df = add_conflicting_columns(create_local_df(spark, EDGE_CASE_ROWS, SCHEMA))
    result = search_forest(build_forest(df, trees=3, shard_rows=100), df, 4, recall=1)
    assert_same_rows(
        result.drop("searched"),
        find_top_k_by_brute_force(VALID_VECTORS, euclidean_distance, 4, 1),
    )


def test_saved_forest_finds_clustered_neighbours_scanning_few_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(100, 32)), (30, 1)) + rng.normal(
        50, 0.1, (3000, 32)
    )
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    build_forest(df).write.parquet(str(tmp_path / "forest"))
    forest = spark.read.parquet(str(tmp_path / "forest"))
    result = search_forest(forest, df.filter("vec_id < 100")).collect()

    nearest = (
        np.linalg.norm(vectors - vector, axis=1).argsort()[1:11]
        for vector in vectors[:100]
    )
    expected = {
        (query_id, n)
        for query_id, neighbour_ids in enumerate(nearest)
        for n in neighbour_ids
    }
    assert len(expected & {(row.query_id, row.vec_id) for row in result}) >= 0.95 * len(
        expected
    )
    assert np.mean([row.searched for row in result]) < 0.05


def test_forest_job_meets_target_recall_with_exact_scores(spark, sample_tables):
    nearest = run_sql(sample_tables, jobs_sql.NEAREST_EMBEDDINGS)
    expected = {(q, n): d for q, _, n, d in collect_rows(nearest)}
    actual = {
        (q, n): d
        for q, _, n, d, _ in collect_rows(jobs.forest_neighbours(spark, sample_tables))
    }
    hits = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12) for pair in hits
    )


def test_bit_slice_search_returns_top_k_inner_products(spark):
    def quantised_inner_product(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))

    df = add_conflicting_columns(create_local_df(spark, EDGE_CASE_ROWS, SCHEMA))
    result = search_bit_slices(build_bit_slices(df, shard_rows=100), df, 5)
    assert_same_rows(
        result,
        find_top_k_by_brute_force(
            VALID_VECTORS | ZERO_VECTORS, quantised_inner_product, 5, -1
        ),
    )


def test_score_overflowing_64_bits_raises(spark):
    df = create_local_df(spark, [(1, [1e9]), (2, [2e9])], SCHEMA)
    with pytest.raises(Exception, match="OverflowError"):
        search_bit_slices(build_bit_slices(df), df).collect()


def test_bit_slice_job_matches_reference_sql(spark, sample_tables):
    result = jobs.bit_sliced_top_k(spark, sample_tables)
    assert_matches_sql(result, sample_tables, jobs_sql.HIGHEST_QUANTISED_PRODUCTS)


@pytest.mark.parametrize(
    ("build", "search"),
    [(build_forest, search_forest), (build_bit_slices, search_bit_slices)],
)
def test_empty_input_returns_no_neighbours(spark, build, search):
    df = create_local_df(spark, [], SCHEMA)
    assert search(build(df), df).count() == 0
