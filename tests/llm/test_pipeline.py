"""End-to-end tests for the five-stage pipeline, on a synthetic corpus with a case for each stage."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tarmac.llm import jobs
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    generate_prose,
    make_uppercase_spam,
    write_corpus,
)

LANGUAGES = ["th", "ka"]
CLEAN_DOCS = [
    (
        n,
        generate_prose(n, 100, LANGUAGES[n % 2]),
        LANGUAGES[n % 2],
        "small" if n % 10 == 0 else "hub",
    )
    for n in range(300)
]
CLEAN_EDGE_CASE_DOCS = [
    (None, generate_prose(300), None, None),
    (301, generate_prose(301, 12_000), "th", "hub"),
]
NO_LANGUAGE_DOCS = [
    (400, None, "th", "hub"),
    (401, "", None, None),
    (402, "12 34", "ka", "hub"),
]
LOW_QUALITY_DOCS = [
    (500 + n, make_uppercase_spam(generate_prose(500 + n)), "th", "hub")
    for n in range(40)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[2],
    (600, *CLEAN_DOCS[4][1:]),
    (601, replace_random_words(CLEAN_DOCS[6][1], 1, 1), "th", "hub"),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list:
    """Run the pipeline and return the input table followed by each stage's output table."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = (
        CLEAN_DOCS
        + CLEAN_EDGE_CASE_DOCS
        + NO_LANGUAGE_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
    )
    labels = [*((n, 1) for n in range(150)), (0, 1), (500, 0), (501, None), (None, 1)]
    source = write_corpus(corpus_dir, docs, labels)
    table = pq.read_table(corpus_dir / "documents.parquet")
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, [["mine"] * len(table)])
    pq.write_table(table, corpus_dir / "documents.parquet")

    corpus_pipeline.run(spark, source, str(corpus_dir / "out"))
    return [table, *map(pq.read_table, sorted((corpus_dir / "out").glob("[0-9]*")))]


def test_each_filter_drops_only_its_target_documents(stages):
    clean = CLEAN_DOCS + CLEAN_EDGE_CASE_DOCS
    for table, expected in zip(
        stages[1:4],
        [clean + LOW_QUALITY_DOCS + DUPLICATE_DOCS, clean + DUPLICATE_DOCS, clean],
    ):
        assert table.column_names == stages[0].column_names
        assert_same_rows(
            table,
            [(*doc, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for doc in expected],
        )


def test_mixing_upsamples_small_source(stages):
    before, after = (table["source"].to_pylist() for table in stages[3:5])
    assert set(collect_rows(stages[4])) < set(collect_rows(stages[3]))
    assert after.count("small") > 2 * before.count("small")
    assert after.count("hub") < before.count("hub")


def test_tokenizes_every_mixed_row(stages):
    reference = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    encoded = zip(
        stages[4]["doc_id"].to_pylist(), reference.encode(stages[4]["text"].to_pylist())
    )
    assert_same_rows(stages[5], [(doc_id, len(ids), ids) for doc_id, ids in encoded])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.columns == ["doc_id", "n_tokens", "ids"] and result.count() == 0
