"""Tests for the max-plus scan against the SentencePiece library's encoding of unchunked texts."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tarmac.llm import jobs
from tarmac.llm.max_plus import find_boundary_states, max_plus_product
from tarmac.llm.piece_model import START_STATE, load_piece_model
from tarmac.llm.piece_scan import PieceTokenizer
from tests.comparing import collect_rows
from tests.llm.corpora import generate_prose, create_texts_df, add_conflicting_columns
from tests.made_up import read_rows


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate random texts, including ones with no spaces, only spaces or out-of-vocabulary characters."""
    rng = random.Random(1)
    alphabets = itertools.cycle(
        ["ab ", "a", "= -", " ", "the r\n\r", "é①😀▁ x\0", "0. a", "etaoin"]
    )
    texts = [
        "".join(rng.choices(next(alphabets), k=rng.randrange(150)))
        for _ in range(count)
    ]
    return ["", *texts]


@pytest.fixture(scope="module")
def bpe_file() -> str:
    return jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def unigram_file(bpe_file, tmp_path_factory) -> str:
    """Write a unigram model with the BPE vocabulary and random scores that sum without rounding error."""
    serialized = SentencePieceProcessor(model_file=bpe_file).serialized_model_proto()
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    rng = random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = (
            -rng.randrange(2000, 12_000) / 1024 if piece.type == piece.NORMAL else 0
        )
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.fixture(scope="module")
def tokenizer(spark, bpe_file) -> PieceTokenizer:
    return PieceTokenizer(spark, bpe_file)


@pytest.mark.parametrize("length", range(1, 8))
def test_scan_finds_highest_scoring_path(length):
    rng, states = random.Random(length), range(3)
    matrices = [
        {a: {b: rng.randrange(999) for b in states} for a in states}
        for _ in range(length)
    ]

    def score_path(path) -> int:
        return sum(
            matrix[a][b]
            for matrix, a, b in zip(matrices, path[:-1], path[1:], strict=True)
        )

    best_score = max(
        score_path((0, *rest)) for rest in itertools.product(states, repeat=length)
    )
    assert score_path(find_boundary_states(matrices, 0)) == best_score
    a, b, c = (matrices * 3)[:3]
    assert max_plus_product(max_plus_product(a, b), c) == max_plus_product(
        a, max_plus_product(b, c)
    )


@pytest.mark.parametrize("kind", ["bpe_file", "unigram_file"])
def test_segmentation_matches_sentencepiece_at_any_chunk_boundary(request, kind):
    model_path = request.getfixturevalue(kind)
    model = load_piece_model(model_path)
    reference = SentencePieceProcessor(model_file=model_path)

    def matches_reference(actual: list[int], text: str) -> bool:
        expected = reference.encode(text)
        scores_match = sum(reference.get_score(actual)) == sum(
            reference.get_score(expected)
        )
        is_equivalent = scores_match and reference.decode(actual) == reference.decode(
            expected
        )
        return is_equivalent if kind == "unigram_file" else actual == expected

    texts = [
        *generate_edge_case_texts(48),
        generate_prose(1),
        generate_prose(2, language="ру"),
    ]
    unchunked_ids = model.encode([model.normalize(text) for text in texts])
    assert all(map(matches_reference, unchunked_ids.to_pylist(), texts))
    assert model.decode(unchunked_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]
    for text, chunk_size in zip(texts, itertools.cycle([1, 23, 50])):
        windows = model.windows(model.normalize(text), chunk_size)
        offsets = [
            state[1]
            for state in find_boundary_states(
                model.transfer_matrices(windows), START_STATE
            )
        ]
        spans = [
            w.text[w.start + a : w.end + b]
            for w, a, b in zip(windows, offsets, offsets[1:])
        ]
        assert matches_reference(model.encode(spans).flatten().to_pylist(), text)

    edge_case_ids = pa.array(
        [None, [], [1, 2], [-1], [None], [reference.piece_to_id("<0xFF>")]]
    )
    assert model.decode(edge_case_ids).to_pylist() == [None, "", "", "⁇ ", "⁇ ", "�"]


def test_large_and_edge_case_documents_match_single_pass_encoding(
    spark, tokenizer, bpe_file
):
    large_text = generate_prose(1, 30_000)
    rows = [
        (None, large_text),
        (1, None),
        (2, large_text),
        (2, large_text),
        (2, "same id"),
        (3, "ab" * 700),
    ]
    rows += [*enumerate(generate_edge_case_texts(16), 10), (10, "")]
    docs = add_conflicting_columns(create_texts_df(spark, rows))
    encoded = tokenizer.encode(docs, verify=True, giant_bytes=100, chunk_chars=200)
    result = encoded.withColumn("text", tokenizer.decode(F.col("ids"))).collect()

    reference = SentencePieceProcessor(model_file=bpe_file)
    expected_ids = [reference.encode(text or "") for _, text in rows]
    expected = Counter(
        (row[0], tuple(ids), reference.decode(ids))
        for row, ids in zip(rows, expected_ids)
    )
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in result) == expected
    assert max(row.n_chunks for row in result) == (len(large_text) + 1) // 200
    assert sum(not row.round_trip for row in result) == sum(
        "▁" in (text or "") for _, text in rows
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert collect_rows(tokenizer.encode(create_texts_df(spark, []))) == []


def test_job_encodes_and_round_trips_every_document(spark, sample_tables, bpe_file):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_rows(sample_tables, "documents")
    }
    expected = SentencePieceProcessor(model_file=bpe_file).encode(list(texts.values()))
    result = jobs.sentence_pieces(spark, sample_tables).toArrow().to_pydict()
    assert dict(zip(result["doc_id"], result["ids"])) == dict(zip(texts, expected))
    assert all(result["round_trip"])
