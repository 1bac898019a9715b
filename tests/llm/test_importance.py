"""Test importance resampling against quality labels and the expected sampling distribution.

The low-quality texts are synthetic.
"""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import jobs
from tarmac.llm.hashing import lower_case_words, words_and_signs
from tarmac.llm.importance import (
    PASSAGE_TOKENS,
    fit_log_ratios,
    gumbel_top_k,
    resample,
    with_importance_weights,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    generate_prose,
    make_uppercase_spam,
    make_repetitive_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.made_up import read_rows

LOW_QUALITY_TEXTS = [
    *(make_uppercase_spam(generate_prose(n)) for n in range(30)),
    *(make_repetitive_text(generate_prose(n)) for n in range(30)),
]
ROWS = list(enumerate([*(generate_prose(n) for n in range(140)), *LOW_QUALITY_TEXTS]))


@pytest.fixture(scope="module")
def log_ratios(spark):
    return fit_log_ratios(
        create_texts_df(spark, ROWS[:70]),
        add_conflicting_columns(create_texts_df(spark, ROWS)),
    )


@pytest.mark.parametrize(
    ("hashed", "plain"),
    [
        (lower_case_words, lambda text: text.lower().split()),
        (
            words_and_signs,
            re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+|[!-/:-@\[-`{-\x7f]+").findall,
        ),
    ],
)
def test_token_hashes_match_iff_tokens_match(hashed, plain):
    shared_prefix_text = " ".join(
        f"{'a' * n}{suffix}" for n in range(45) for suffix in "bcB"
    )
    texts = [
        "skipped",
        "",
        "It's é, É!! it",
        "it",
        " \n",
        shared_prefix_text,
        shared_prefix_text,
        generate_prose(1, language="ру"),
    ]
    hashes, offsets = hashed(pa.array(texts)[1:])
    tokens = [plain(text) for text in texts[1:]]
    assert np.diff(offsets).tolist() == [len(doc_tokens) for doc_tokens in tokens]
    tokens = sum(tokens, [])
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_resample_drops_only_low_quality_docs_and_preserves_columns(spark, log_ratios):
    docs_df = add_conflicting_columns(create_texts_df(spark, ROWS))
    assert_same_rows(resample(docs_df, log_ratios), collect_rows(docs_df)[:140])


@pytest.mark.parametrize("k", [0, 1, 150, 999])
def test_selects_exactly_top_k_gumbel_keys(spark, log_ratios, k):
    results = gumbel_top_k(
        with_importance_weights(create_texts_df(spark, ROWS), log_ratios), k
    ).collect()
    ranked_rows = sorted(results, key=lambda row: -row.gumbel_key)
    assert [row.selected for row in ranked_rows] == [
        rank < k for rank in range(len(ROWS))
    ]


def test_small_sample_is_proportional_to_weights(spark, log_ratios):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a', '') AS text"
    )
    # Each token contributes a unigram and a bigram, so any word gets 3x the weight of empty text.
    uniform_log_ratios = np.full_like(log_ratios, math.log(3) / 2 / PASSAGE_TOKENS)
    sampled_rows = resample(docs_df, uniform_log_ratios, k=1000).collect()
    assert (
        len(sampled_rows) == 1000
        and 700 < sum(row.text == "a" for row in sampled_rows) < 800
    )


def test_weights_handle_null_empty_long_and_duplicate_texts(spark, log_ratios):
    long_text = f"{generate_prose(1, 2000)} {' '.join(LOW_QUALITY_TEXTS * 20)}"
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (3, generate_prose(3)),
        (3, generate_prose(3)),
    ]
    weighted_df = with_importance_weights(
        add_conflicting_columns(create_texts_df(spark, rows)), log_ratios
    )
    null_row, empty_row, low_quality_row, original, duplicate = gumbel_top_k(
        weighted_df, 2
    ).collect()
    assert null_row.log_weight == empty_row.log_weight == 0 > low_quality_row.log_weight
    assert original == duplicate and original.selected and not low_quality_row.selected


@pytest.mark.parametrize("rows", [[], ROWS])
def test_empty_target_keeps_all_docs(spark, rows):
    docs_df = create_texts_df(spark, rows)
    assert resample(docs_df, fit_log_ratios(docs_df.limit(0), docs_df)).count() == len(
        rows
    )


def test_job_selection_matches_quality_labels(spark, sample_tables):
    selected = dict(
        collect_rows(
            jobs.importance_resampling(spark, sample_tables)["doc_id", "selected"]
        )
    )
    assert len(selected) == len(read_rows(sample_tables, "documents"))
    for quality in (0, 1):
        labels = [
            row
            for row in read_rows(sample_tables, "labels")
            if row["quality"] == quality
        ]
        assert np.mean([selected[row["doc_id"]] == quality for row in labels]) > 0.95
