"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import jobs, open_buckets
from tarmac.llm.components import connected_components
from tarmac.llm.darts import WeightedSets, compute_sketches
from tarmac.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tarmac.llm.similarity import Similarity
from tarmac.runtime import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    replace_random_words,
    generate_prose,
    create_texts_df,
    add_conflicting_columns,
)
from tests.made_up import read_rows


def cluster_by_brute_force(rows: list[tuple]) -> list[tuple]:
    inverted_index = defaultdict(list)
    total_weights = Counter()
    shared_weights = Counter()
    for row_index, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        shingles = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
        for shingle, count in shingles.items():
            inverted_index[shingle].append((row_index, 1 + math.log(count)))
            total_weights[row_index] += 1 + math.log(count)
    for postings in inverted_index.values():
        for (a, weight_a), (b, weight_b) in itertools.combinations(postings, 2):
            shared_weights[a, b] += min(weight_a, weight_b)
    labels = np.arange(len(rows))
    for (a, b), weight in shared_weights.items():
        if weight / (total_weights[a] + total_weights[b] - weight) >= 0.8 - 1e-9:
            labels[labels == labels[a]] = labels[b]
    members = (
        [rows[n][0] for n in np.flatnonzero(labels == label)] for label in labels
    )
    return [
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for (doc_id, _), ids in zip(rows, members)
    ]


@pytest.mark.parametrize(("size", "scale"), [(3, 1), (50, 10), (2000, 0.3), (10, 1000)])
def test_sketch_collision_rate_matches_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    weights_a = rng.random(size) * scale
    weights_b = weights_a * rng.uniform(0.5, 1.5, size)
    weighted_sets = WeightedSets(
        np.tile(elements, 2), np.r_[weights_a, weights_b], np.r_[0, size, 2 * size]
    )
    sketches = compute_sketches(weighted_sets, 4000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(similarity, abs=0.025)
    assert (
        compute_sketches(WeightedSets(elements, weights_b, np.r_[0, size]), 4000)
        == sketches[1]
    ).all()


@pytest.mark.parametrize("last_step", [0, 20])
def test_connected_components_of_chain_and_star_graphs(spark, last_step):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((100, n) for n in range(100, 400)),
        (500, 500),
    ]
    members = defaultdict(set)
    roots = connected_components(
        create_local_df(spark, edges, "a long, b long"), last_step
    )
    for node, root in collect_rows(roots):
        members[root].add(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(40)),
        list(range(100, 400)),
    ]


@pytest.mark.parametrize("crowded_blocks", [0, 1000])
def test_clusters_match_brute_force_when_split_across_blocks(
    spark, monkeypatch, crowded_blocks
):
    monkeypatch.setattr(open_buckets, "CROWDED_BLOCKS", crowded_blocks)
    base = generate_prose(1, 150)
    passage = generate_prose(2, 60)
    edit_chain = [generate_prose(3, 100)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 1, 1000 + step))
    texts = [
        *(replace_random_words(base, 1 + n % 5, n) for n in range(120)),
        *edit_chain,
        *(f"{passage} {generate_prose(10 + n, 5 + n)}" for n in range(40)),
        *[generate_prose(4)] * 100,
        *(generate_prose(100 + n) for n in range(30)),
        *(
            None,
            "",
            " \n",
            "one",
            "ONE",
            "one two",
            generate_prose(4).upper().replace(" ", " \t"),
        ),
        *(
            replace_random_words(generate_prose(5, 20_000), num_edits, num_edits)
            for num_edits in (0, 100, 2000)
        ),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[5]),
        (None, "alone"),
        (1, "same id"),
    ]
    clusters = cluster_near_duplicates(
        add_conflicting_columns(create_texts_df(spark, rows)), block_bytes=40_000
    )
    assert_same_rows(clusters, cluster_by_brute_force(rows))


def test_prunes_texts_sharing_only_a_passage_from_oversized_bucket(spark):
    texts = [f"{generate_prose(0, 60)} {generate_prose(n, 30)}" for n in range(1, 200)]
    texts.append(replace_random_words(texts[7], 1, 1))
    rows = [
        (1, node, 1000, node % 9, node, node > 0, text)
        for node, text in enumerate(texts)
    ]
    schema = "bucket long, node long, load int, block long, label long, stray boolean, text string"
    nodes = create_local_df(spark, rows, schema)
    remaining_nodes = open_buckets.prune_unmatchable_nodes(
        nodes.drop("text"), nodes, Similarity(), 10_000
    )
    assert_same_rows(remaining_nodes.select("node"), [(0,), (7,), (199,)])


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (9, generate_prose(1)),
        (4, replace_random_words(generate_prose(1), 1, 1)),
        (5, generate_prose(2)),
        (5, generate_prose(2)),
        (None, None),
    ]
    docs = add_conflicting_columns(create_texts_df(spark, rows))
    assert_same_rows(
        drop_near_duplicates(docs), [collect_rows(docs)[n] for n in (1, 2, 4)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_texts_df(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_documents(spark, sample_tables):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_tables, "documents")
    ]
    assert_same_rows(
        jobs.near_duplicates(spark, sample_tables), cluster_by_brute_force(rows)
    )
