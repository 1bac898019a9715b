"""Store a corpus as a single stream of token ids, in files of compressed bit or byte planes.

The output directory contains `*.planes` files of concatenated chunks (see `plane_codec`) and a
Parquet table, `index`, with one row per chunk:

    file, offset, size   the chunk's file and byte range
    start, n_ids         the chunk's range in the global token stream
    documents            (id, at, n_tokens) per document starting in it; `at` is chunk-relative

Each task attempt writes its own file and only indexed files are read, so task failures and retries
are safe. The directory must be on a file system supported by PyArrow.
"""

import os
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.batches import WorkerCachedModel, lengths_to_offsets, slice_by_bytes
from tarmac.llm.columns import get_shuffle_partitions, text_or_empty
from tarmac.llm.plane_codec import PLANE_BITS, pack_chunk, read_chunk
from tarmac.llm.word_cache import (
    ID_LIST_TYPE,
    SLICE_BYTES,
    WordCache,
    encode_distinct_words,
)
from tarmac.runtime import checkpoint, collect_bounded, create_local_df
from tarmac.sources.folders import Folder, get_executor_file_system

_INDEX_SCHEMA = (
    "file string, offset long, size long, start long, n_ids long, "
    "documents array<struct<id long, at long, n_tokens long>>"
)
_DOCUMENTS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("id", "at", "n_tokens")])
)

# Only Latin-1 letters are case-folded: they lowercase to a single character and never combine.
_TRAILING_PUNCTUATION_PATTERN = "[!#$%&*,.:;?]+$"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+($|{_TRAILING_PUNCTUATION_PATTERN})"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    fold_words: bool = False,
    block_ids: int = 2**17,
    plane_bits: int = 8,
    level: int = 3,
    files: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text, append `end_id`, and write the tokens by ascending document id.

    Documents are range-partitioned into at most `files` files (default: the shuffle partition
    count). Chunks hold `block_ids` ids; only the last in each file may be shorter. Set `by_word` to
    encode each distinct word only once, provided the tokenizer drops whitespace and never merges
    across it. Also set `fold_words` if the tokenizer is case-insensitive and splits letters from
    punctuation, so that `Word,` can reuse the encoding of `word`.

    Null text is treated as empty and yields only `end_id`. Long texts span multiple chunks. Null
    document ids sort first, ties are broken by a hash of the text, and duplicate rows are kept.
    Empty input produces an empty index. Other columns are ignored. Fails if `path` already exists.
    """
    if plane_bits not in PLANE_BITS or block_ids < 1:
        raise ValueError(
            f"plane_bits must be one of {PLANE_BITS}, and block_ids positive"
        )
    spark = docs.sparkSession
    files = files or get_shuffle_partitions(spark)
    encoder = WorkerCachedModel(
        spark, _build_encoder(Tokenizer.from_file(tokenizer_file), by_word, fold_words)
    )
    sorted_df = (
        docs.select(F.col(id_column).cast("long"), text_or_empty(text_column))
        .toDF("id", "text")
        .repartitionByRange(files, "id", F.xxhash64("text"))
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    with Folder(spark, path).publishing() as staging_path:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _blocks(_encode_batches(batches, encoder.get(), end_id), block_ids)
            return _write_file(staging_path, blocks, plane_bits, level)

        index_df = checkpoint(sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA))
        _with_global_offsets(index_df, files).write.parquet(f"{staging_path}/index")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk index of a directory written by `write_token_files`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and `ids`, including the end id.

    `start` is the document's offset in the global token stream. `ids` is an array or, if `packed`
    is set, a binary value of little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path).path
    index_df = (
        read_chunk_index(spark, path)
        .filter(F.size("documents") > 0)
        .repartitionByRange(get_shuffle_partitions(spark), "start")
        .sortWithinPartitions("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = get_executor_file_system(folder)
        for batch in batches:
            for row in range(len(batch)):
                (entry,) = batch.slice(row, 1).to_pylist()
                with fs.open_input_file(f"{root}/{entry['file']}") as file:
                    yield _read_documents(file, entry, packed)

    ids_type = "binary" if packed else "array<int>"
    return index_df.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _build_encoder(tokenizer: Tokenizer, by_word: bool, fold_words: bool) -> Callable:
    """Build a function that encodes an Arrow array of texts into lists of token ids."""
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        # Each task has one core, but by default the library starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    if not by_word:
        return encode
    cache = WordCache(encode)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        if not fold_words:
            return cache.encode(words)
        return encode_distinct_words(
            words, lambda distinct: cache.encode(_folded(distinct))
        )

    return encode_by_word


def _folded(words: pa.Array) -> pa.ListArray:
    """Lowercase plain words and split off their trailing punctuation; leave others unchanged."""
    separated = pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r" \0")
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    return pc.ascii_split_whitespace(
        pc.if_else(is_plain, pc.utf8_lower(separated), words)
    )


def _encode_batches(
    batches, encode, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            id_lists = encode(batch["text"][row_slice])
            ids = id_lists.values.to_numpy().view(np.uint32)
            offsets = id_lists.offsets.to_pylist()
            for doc_id, start, stop in zip(
                batch["id"][row_slice].to_pylist(), offsets, offsets[1:]
            ):
                yield doc_id, np.concatenate([ids[start:stop], end_token])


def _blocks(documents, block_ids: int) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Split a document stream into blocks, each with entries for the documents starting in it."""
    buffer, doc_entries, num_buffered = [], [], 0
    for doc_id, ids in documents:
        doc_entries.append((doc_id, num_buffered, len(ids)))
        buffer.append(ids)
        num_buffered += len(ids)
        if num_buffered >= block_ids:
            stream = np.concatenate(buffer)
            num_buffered %= block_ids
            for block in stream[: len(stream) - num_buffered].reshape(-1, block_ids):
                yield block, doc_entries
                doc_entries = []
            buffer = [stream[len(stream) - num_buffered :]]
    if num_buffered:
        yield np.concatenate(buffer), doc_entries


def _write_file(
    folder: str, blocks, plane_bits: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's blocks and yield their index rows, with `start` relative to the file."""
    block = next(blocks, None)
    if block is None:
        return
    task = TaskContext.get()
    file_name = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.planes"
    fs, root = get_executor_file_system(folder)
    fs.create_dir(root)
    offset = start = 0
    with fs.open_output_stream(f"{root}/{file_name}") as file:
        while block is not None:
            ids, doc_entries = block
            size = file.write(pack_chunk(ids, plane_bits, level))
            location = {"file": [file_name], "offset": [offset], "size": [size]}
            token_range = {"start": [start], "n_ids": [len(ids)]}
            yield pa.record_batch(
                location
                | token_range
                | {"documents": pa.array([doc_entries], _DOCUMENTS_TYPE)}
            )
            offset, start, block = offset + size, start + len(ids), next(blocks, None)


def _with_global_offsets(index_df: DataFrame, files: int) -> DataFrame:
    """Convert each chunk's `start` to a global offset by adding preceding files' token counts."""
    totals = index_df.groupBy("file").agg(F.sum("n_ids").alias("n_ids"))
    totals = collect_bounded(totals, files, "files").to_pylist()
    totals.sort(key=lambda row: int(row["file"].split("-")[1]))
    prefix_sums = accumulate((row["n_ids"] for row in totals), initial=0)
    base_offsets = zip((row["file"] for row in totals), prefix_sums)
    base_offsets = create_local_df(
        index_df.sparkSession, base_offsets, "file string, base long"
    )
    joined_df = index_df.join(F.broadcast(base_offsets), "file")
    return joined_df.withColumn("start", F.col("start") + F.col("base")).drop("base")


def _read_documents(file, entry: dict, packed: bool) -> pa.RecordBatch:
    """Read the documents that start in a chunk. The last one may continue into later chunks."""
    documents = entry["documents"]
    lengths = np.array([document["n_tokens"] for document in documents])
    offsets = documents[0]["at"] + lengths_to_offsets(lengths)
    file.seek(entry["offset"])
    blocks, ids_read = [], 0
    while ids_read < offsets[-1]:
        blocks.append(read_chunk(file))
        ids_read += len(blocks[-1])
    stream = np.concatenate(blocks)
    if packed:
        ids = pa.array(
            [stream[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()
        )
    else:
        ids = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(stream, pa.int32())
        )
    doc_ids = pa.array([document["id"] for document in documents], pa.int64())
    starts = entry["start"] + offsets[:-1]
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
    )
