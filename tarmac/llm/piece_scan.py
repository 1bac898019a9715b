"""SentencePiece encoding using a max-plus parallel scan, plus decoding.

The Viterbi path over a text's pieces is computed in three steps, so a very large document can be
split across many tasks and still produce exactly the same ids as a single sequential pass:

1. Compute each chunk's transfer matrix between its entry and exit boundary states.
2. Multiply each document's (tiny) matrices in a tree reduction to resolve every boundary state.
3. Backtrace each chunk independently between its two boundary states.

A regular document is a single chunk with known boundaries, so it only needs step 3, which runs
map-side without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tarmac.llm.batches import WorkerCachedModel, slice_by_bytes
from tarmac.llm.columns import fingerprint, text_or_empty
from tarmac.llm.max_plus import Matrix, find_boundary_states
from tarmac.llm.piece_model import START_STATE, Window, load_piece_model
from tarmac.llm.word_cache import SLICE_BYTES

_STATE_TYPE = "struct<back int, ahead int>"
_MATRIX_TYPE = f"array<struct<entry {_STATE_TYPE}, exit {_STATE_TYPE}, score double>>"
_WINDOW_TYPE = "struct<text string, start int, end int>"


class PieceTokenizer:
    """Distributed SentencePiece tokenizer. The model file is only needed on the driver."""

    def __init__(self, spark: SparkSession, model_file: str):
        self._model = WorkerCachedModel(spark, load_piece_model(model_file))

    def encode(
        self,
        docs: DataFrame,
        *,
        verify: bool = False,
        giant_bytes: int = 2**15,
        chunk_chars: int = 2**12,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Tokenize documents, returning one row each with the document id, `n_chunks` and `ids`.

        Texts larger than `giant_bytes` are split into chunks of `chunk_chars` characters. BPE
        models match the SentencePiece library regardless of these two settings; unigram models may
        break ties between equal-scoring paths differently. No BOS or EOS id is added. If `verify`
        is set, a `round_trip` column indicates whether the ids decode to exactly the input text.

        Null text is treated as empty and yields no token ids. Document ids may be null or
        duplicated, and duplicate rows are preserved. Other columns are ignored. Empty input
        returns no rows.
        """
        texts_df = docs.select(F.col(id_column), text_or_empty(text_column)).toDF(
            "id", "text"
        )
        is_large = F.octet_length("text") > giant_bytes
        regular_df = texts_df.where(~is_large).withColumn("n_chunks", F.lit(1))
        regular_df = self._backtraced(regular_df, whole_texts=True, verify=verify)

        round_trip_ok = fingerprint(F.col("id"), self.decode(F.col("ids"))) == F.col(
            "document"
        )
        large_df = self._scanned(self._chunks(texts_df.where(is_large), chunk_chars))
        large_df = large_df.withColumn("round_trip", round_trip_ok).select(
            *regular_df.columns
        )
        return regular_df.union(large_df).withColumnRenamed("id", id_column)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to the original text, as normalised by the model.

        The whitespace marker U+2581 decodes to a space. A null array returns null. Control ids are
        skipped, and null or out-of-range ids decode to the model's unknown-token symbol.
        """
        model = self._model

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return model.get().decode(id_lists)

        return decode_ids(ids)

    def _chunks(self, large_df: DataFrame, chunk_chars: int) -> DataFrame:
        """Distribute document chunks across tasks, deduplicated with a count in `copies`."""
        model = self._model
        arrow_type = _ddl_to_arrow_type(_WINDOW_TYPE)

        def split_into_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, text in enumerate(batch["text"]):
                    windows = model.get().windows(
                        model.get().normalize(text.as_py()), chunk_chars
                    )
                    chunks = batch.select(["document", "id"]).take([row] * len(windows))
                    chunks = chunks.append_column(
                        "chunk", np.arange(len(windows), dtype=np.int32)
                    )
                    yield chunks.append_column("window", pa.array(windows, arrow_type))

        keyed_df = large_df.select(
            fingerprint(F.col("id"), F.col("text")).alias("document"), "*"
        )
        schema = (
            f"{keyed_df.drop('text').schema.toDDL()}, chunk int, window {_WINDOW_TYPE}"
        )
        grouped_chunks = keyed_df.mapInArrow(split_into_chunks, schema).groupBy(
            "document", "chunk"
        )
        first_values = [F.first(name).alias(name) for name in ("id", "window")]
        return grouped_chunks.agg(*first_values, F.count("*").alias("copies"))

    def _scanned(self, chunks_df: DataFrame) -> DataFrame:
        start = F.col("window.start") + F.col("skip")
        end = F.col("window.end") + F.col("extend")
        span_text = F.substring("window.text", start + 1, end - start).alias("text")
        doc_columns = ["document", "id", "copies"]
        spans_df = chunks_df.join(self._boundaries(chunks_df), ["document", "chunk"])
        encoded_df = self._backtraced(
            spans_df.select(*doc_columns, "chunk", span_text), whole_texts=False
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]
        return (
            encoded_df.groupBy(*doc_columns)
            .agg(
                F.count("*").cast("int").alias("n_chunks"),
                F.flatten(ordered_ids).alias("ids"),
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        )

    def _boundaries(self, chunks_df: DataFrame) -> DataFrame:
        """Compute how far best-path pieces overlap each chunk's start (`skip`) and end (`extend`)."""
        model = self._model
        arrow_type = _ddl_to_arrow_type(_MATRIX_TYPE)

        @F.arrow_udf(_MATRIX_TYPE)
        def compute_matrices(windows: pa.Array) -> pa.Array:
            parsed_windows = (Window(**window.as_py()) for window in windows)
            return pa.array(
                map(_matrix_to_cells, model.get().transfer_matrices(parsed_windows)),
                arrow_type,
            )

        def resolve_boundaries(doc_chunks):
            doc_chunks = doc_chunks.sort_by("chunk")
            matrices = [
                _cells_to_matrix(cells.as_py()) for cells in doc_chunks["matrix"]
            ]
            overlaps = np.array(
                [ahead for _, ahead in find_boundary_states(matrices, START_STATE)],
                np.int32,
            )
            key_columns = {name: doc_chunks[name] for name in ("document", "chunk")}
            return pa.table(
                key_columns | {"skip": overlaps[:-1], "extend": overlaps[1:]}
            )

        matrices_df = chunks_df.select(
            "document", "chunk", compute_matrices("window").alias("matrix")
        )
        schema = "document binary, chunk int, skip int, extend int"
        return matrices_df.groupBy("document").applyInArrow(resolve_boundaries, schema)

    def _backtraced(
        self, spans_df: DataFrame, whole_texts: bool, verify: bool = False
    ) -> DataFrame:
        """Replace `text` (a full text or a normalised span) with the `ids` of its best path.

        Verification runs here because a separate step would need a second Python worker per task.
        """
        cached_model = self._model

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
                    model, texts = cached_model.get(), batch["text"][row_slice]
                    preprocess = model.normalize if whole_texts else str
                    ids = model.encode([preprocess(text.as_py()) for text in texts])
                    encoded = (
                        batch[row_slice].drop_columns("text").append_column("ids", ids)
                    )
                    if verify:
                        round_trip_ok = pc.equal(model.decode(ids), texts)
                        encoded = encoded.append_column("round_trip", round_trip_ok)
                    yield encoded

        added_fields = (
            "ids array<int>, round_trip boolean" if verify else "ids array<int>"
        )
        return spans_df.mapInArrow(
            encode_batches, f"{spans_df.drop('text').schema.toDDL()}, {added_fields}"
        )


def _ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def _matrix_to_cells(matrix: Matrix) -> list[tuple]:
    return [
        (entry_state, *cell)
        for entry_state, row in matrix.items()
        for cell in row.items()
    ]


def _cells_to_matrix(cells: list[dict]) -> Matrix:
    matrix: Matrix = {}
    for cell in cells:
        entry_state, exit_state = (
            tuple(cell[field].values()) for field in ("entry", "exit")
        )
        matrix.setdefault(entry_state, {})[exit_state] = cell["score"]
    return matrix
