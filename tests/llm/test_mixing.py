"""Tests for Poisson resampling against reference quantiles and target source proportions."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import jobs
from tarmac.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from tarmac.runtime import create_local_df
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def test_poisson_quantile_matches_inverse_cdf(spark):
    expected = []
    for mean in (0.0, 1e-9, 0.3, 1.0, 17.5, 90.0, 5000.0):
        log_pmf = (
            k * math.log(mean or 1e-300) - mean - math.lgamma(k + 1)
            for k in range(6000)
        )
        cdf = np.cumsum(np.exp(list(log_pmf)))
        for probability in (1e-6, 0.01, 0.3678, 0.368, 0.5, 0.9, 0.999999):
            expected.append(
                (mean, probability, int(np.searchsorted(cdf, probability, "right")))
            )
    df = create_local_df(
        spark, [row[:2] for row in expected], "mean double, chance double"
    )
    assert_same_rows(
        df.select("*", poisson_quantile(F.col("mean"), F.col("chance"))), expected
    )


def test_mix_matches_target_proportions_and_shuffles_deterministically(spark):
    sources = ["hub"] * 3000 + ["small"] * 300 + [None] * 600 + ["unwanted"] * 100
    docs = create_local_df(
        spark, [(n, "text", source) for n, source in enumerate(sources)], SCHEMA
    )
    rates = compute_repetition_rates(
        docs, {"hub": 1, "small": 2, None: 1, "absent": 9}, epochs=3
    )
    expected = [("hub", 1.0), ("small", 20.0), (None, 5.0), ("unwanted", 0.0)]
    assert_same_rows(rates.select("source", "rate"), expected)

    mix = mix_sources(docs, rates).collect()
    targets = {"hub": 3000, "small": 6000, None: 3000}
    assert Counter(row.source for row in mix) == pytest.approx(targets, rel=0.06)
    assert Counter(row.source for row in mix[:2000] * 6) == pytest.approx(
        targets, rel=0.15
    )
    assert sum(row.source == "hub" and not row.copy for row in mix) == pytest.approx(
        1896, rel=0.06
    )
    assert [row.shuffle_key for row in mix] == sorted(row.shuffle_key for row in mix)
    assert mix_sources(docs.repartition(5), rates).collect() == mix
    assert mix_sources(docs, rates, seed=1).collect() != mix


def test_heavily_upsampled_source_has_contiguous_copy_indices(spark):
    docs = create_local_df(spark, [(1, "rare", "a")], SCHEMA)
    rates = create_local_df(spark, [("a", 4000.0)], "source string, rate double")
    copy_indices = [row.copy for row in mix_sources(docs, rates).collect()]
    assert (
        sorted(copy_indices) == list(range(len(copy_indices)))
        and 3700 < len(copy_indices) < 4300
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "é" * 500_000, "a"),
        (3, "x", "b"),
        (3, "x", "b"),
    ]
    docs = add_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    sizes = compute_repetition_rates(docs, temperature=1).select(
        "source", "size", "rate"
    )
    assert_same_rows(sizes, [(None, 1, 1.0), ("a", 1_000_002, 1.0), ("b", 4, 1.0)])

    rates = sizes.withColumn("rate", F.lit(12.0))
    mix = mix_sources(docs, rates, details=False)
    counts = Counter(collect_rows(mix))
    assert mix.columns == docs.columns and counts.keys() == set(collect_rows(docs))
    assert counts[collect_rows(docs)[-1]] % 2 == 0
    assert mix_sources(docs, rates).select("rate", "count").first() == (12.0, "mine")


def test_empty_input_returns_empty_mix(spark):
    docs = create_local_df(spark, [], SCHEMA)
    assert mix_sources(docs, compute_repetition_rates(docs)).count() == 0


def test_job_preserves_corpus_size_without_python_udfs(spark, sample_tables):
    mix = jobs.poisson_source_mix(spark, sample_tables)
    assert "Python" not in get_query_plan(mix) and "InArrow" not in get_query_plan(mix)
    doc_count = spark.read.parquet(f"{sample_tables}/documents.parquet").count()
    assert mix.count() == pytest.approx(doc_count, rel=0.15)
