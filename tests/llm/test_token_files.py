"""Round-trip tests for plane-encoded token files against the tokenizer's encoding of full texts."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tarmac.llm import jobs
from tarmac.llm.plane_codec import pack_chunk, read_chunk
from tarmac.llm.token_files import read_chunk_index, read_token_files, write_token_files
from tarmac.llm.word_cache import ID_LIST_TYPE, WordCache
from tests.comparing import collect_rows
from tests.llm.corpora import generate_prose, create_texts_df, add_conflicting_columns
from tests.made_up import read_rows

EDGE_CASE_ROWS = [
    (None, "no id"),
    (-5, None),
    (1, ""),
    (2, " \t\n\x0b\x0c\r "),
    (
        3,
        "It's  WE'LL\u00a0x\u2028y \u0301e e\u0301 ΟΔΟΣ İ. 😀 <|endoftext|>a\x00b\x1cc 12.5!?",
    ),
    (4, "twice"),
    (4, "twice"),
    (
        5,
        " ".join(
            f"{chr(n)} A{chr(n)}?! {chr(n)}b.'s {chr(n)}\u030c," for n in range(33, 400)
        ),
    ),
    (7, generate_prose(7, 20_000)),
    (8, "x" * 5000),
    *((n, generate_prose(n)) for n in range(10, 40)),
]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("limit", [1, 256, 50_000, 2**32])
def test_chunk_round_trips_token_ids(plane_bits, limit):
    ids = np.random.default_rng(0).integers(0, limit, 1003).astype(np.uint32)
    buffer = io.BytesIO(
        pack_chunk(ids, plane_bits, 3) + pack_chunk(ids[:1], plane_bits, 3)
    )
    assert read_chunk(buffer).tolist() == ids.tolist() and read_chunk(
        buffer
    ).tolist() == [ids[0]]


def test_corrupted_chunk_raises():
    chunk = bytearray(pack_chunk(np.random.default_rng(0).integers(0, 256, 1000), 8, 3))
    chunk[500] ^= 1
    with pytest.raises(zstandard.ZstdError):
        read_chunk(io.BytesIO(chunk))


@pytest.mark.parametrize("max_words", [10, 200])
def test_word_cache_encodes_correctly_after_eviction(max_words):
    def encode_as_bytes(words: pa.Array) -> pa.Array:
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], ID_LIST_TYPE
        )

    cache = WordCache(encode_as_bytes, max_words)
    for seed in range(6):
        texts = [generate_prose(seed).split(), [], generate_prose(seed + 1).split()]
        expected = [list("".join(words).encode()) for words in texts]
        assert cache.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    ("vocabulary", "options"),
    [
        (jobs.WORD_VOCABULARY, {"by_word": True, "fold_words": True}),
        (jobs.WORD_VOCABULARY, {"by_word": True}),
        ("byte_bpe_50k.json", {"plane_bits": 1}),
    ],
)
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, options
):
    output_path = str(tmp_path / "a b%20")
    tokenizer_path = jobs.resolve_tokenizer_path(vocabulary)
    docs = add_conflicting_columns(create_texts_df(spark, EDGE_CASE_ROWS[::-1]))
    write_token_files(
        docs, output_path, tokenizer_path, 2, block_ids=500, files=3, **options
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in EDGE_CASE_ROWS
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(EDGE_CASE_ROWS, starts, expected_ids)
    ]
    assert (
        collect_rows(read_token_files(spark, output_path).orderBy("start")) == expected
    )

    token_stream = sum(expected_ids, [])
    chunks = read_chunk_index(spark, output_path).collect()
    assert sum(chunk.n_ids != 500 for chunk in chunks) <= 3
    for chunk in chunks:
        chunk_bytes = (tmp_path / "a b%20" / chunk.file).read_bytes()[chunk.offset :][
            : chunk.size
        ]
        assert (
            read_chunk(io.BytesIO(chunk_bytes)).tolist()
            == token_stream[chunk.start :][: chunk.n_ids]
        )


def test_empty_input_writes_empty_output_and_rejects_overwrite(spark, tmp_path):
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.WORD_VOCABULARY)
    args = create_texts_df(spark, []), str(tmp_path / "out"), tokenizer_path
    write_token_files(*args, 2)
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args, 2)


def test_job_reports_offsets_token_counts_and_checksums(spark, sample_tables):
    docs = sorted(read_rows(sample_tables, "documents"), key=lambda doc: doc["doc_id"])
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.WORD_VOCABULARY))
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    expected_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    rows = zip(docs, accumulate(map(len, expected_ids), initial=0), expected_ids)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids)) for doc, start, ids in rows
    ]
    assert (
        sorted(collect_rows(jobs.token_plane_files(spark, sample_tables))) == expected
    )
