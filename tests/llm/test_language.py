"""Tests for language identification, evaluated by accuracy on held-out texts."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from tarmac.llm import jobs
from tarmac.llm.language import (
    generate_codewords,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tarmac.runtime import create_local_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    generate_prose,
    create_texts_df,
    add_conflicting_columns,
    write_corpus,
)
from tests.made_up import read_rows

SCHEMA = "doc_id long, text string, lang string"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    languages = ["th"] * 2000 + ["ka"] * 40 + ["ру"] * 10
    rows = [
        (n, generate_prose(n, 30, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [
        (None, generate_prose(0), None),
        (-1, None, "null"),
        (-2, "123", "digits"),
        rows[-1],
    ]
    return fit_language_model(
        add_conflicting_columns(create_local_df(spark, rows, SCHEMA)), max_rows=300
    )


@pytest.mark.parametrize(
    ("count", "least_distance"), [(2, 1), (4, 4), (6, 16), (40, 15)]
)
def test_codewords_meet_minimum_hamming_distance(count, least_distance):
    codewords = generate_codewords(count)
    distances = (codewords[:, None] != codewords).sum(axis=2)[np.triu_indices(count, 1)]
    assert distances.min() >= least_distance


def test_learns_rare_languages_despite_class_imbalance(spark, model):
    assert model.languages == tuple(SYLLABLES)
    rows = [
        (n, generate_prose(5000 + n, 8, lang), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    predictions = identify_language(
        create_local_df(spark, rows, SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_codewords_correct_one_inverted_classifier(spark):
    rows = [
        (n, " ".join([chr(ord("a") + n % 5) * 3] * 9), f"l{n % 5}") for n in range(50)
    ]
    docs = create_local_df(spark, rows, SCHEMA)
    model = fit_language_model(docs)
    classifiers = model.classifiers.copy()
    classifiers[:, 0] *= -1
    predictions = identify_language(docs, replace(model, classifiers=classifiers))
    assert predictions.filter("lang_pred != lang").count() == 0


def test_identifies_and_filters_edge_case_texts(spark, model):
    expected = {
        None: ("und", True),
        "": ("und", True),
        "12 ½ ?! 😀 \u0301": ("und", True),
        "漢字": (None, True),
        generate_prose(1, 3, "ka")
        + " 7" * 200_000
        + generate_prose(2, 200, "ру"): ("ру", False),
        generate_prose(3).upper(): ("th", False),
    }
    docs = add_conflicting_columns(
        create_texts_df(spark, [(None, text) for text in expected] * 2)
    )
    predictions = identify_language(docs, model, min_lead=0.6).collect()
    assert len(predictions) == 2 * len(expected)
    for row in predictions:
        language, ambiguous = expected[row.text]
        assert (row.lang_pred, row.ambiguous) == (language or row.lang_pred, ambiguous)
        assert (row.score == 0) == (language == "und") and row.fields == "mine"
    filtered_docs = filter_by_language(docs, model, ["th"], min_lead=0.6)
    assert collect_rows(filtered_docs) == collect_rows(docs)[-1:] * 2


def test_empty_and_single_language_models(spark):
    docs = create_local_df(spark, [(1, "some words", "th"), (2, "...", None)], SCHEMA)
    empty_model = fit_language_model(docs.limit(0))
    assert (
        collect_rows(identify_language(docs, empty_model).select("lang_pred"))
        == [("und",)] * 2
    )
    assert collect_rows(filter_by_language(docs, empty_model).select("doc_id")) == [
        (1,)
    ]
    assert identify_language(docs, fit_language_model(docs)).first()[3:] == (
        "th",
        1.0,
        False,
    )
    assert identify_language(docs.limit(0), empty_model).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, sample_tables):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(sample_tables, "documents")
    }
    predictions = jobs.codeword_languages(spark, sample_tables).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: is_held_out(doc_id) for doc_id in languages
    }
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_job_does_not_train_on_held_out_labels(spark, tmp_path):
    docs = [
        (n, generate_prose(n), "secret" if is_held_out(n) else "th", "a")
        for n in range(40)
    ]
    predictions = jobs.codeword_languages(spark, write_corpus(tmp_path, docs))
    assert {row.lang_pred for row in predictions.collect()} == {"th"}
