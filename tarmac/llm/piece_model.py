"""Executor-side SentencePiece model: encoding, decoding and per-chunk transfer matrices."""

import re
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tarmac.llm.batches import (
    lengths_to_offsets,
    slice_by_bytes,
    concat_ranges,
    get_utf8_buffers,
)
from tarmac.llm.max_plus import Matrix
from tarmac.llm.piece_lattice import Lattice
from tarmac.llm.word_cache import WordCache

SPACE_MARK = "▁"

# A boundary's state describes the piece covering the preceding character, as its character counts
# before and after the boundary. The start of a text has no such piece.
START_STATE = (0, 0)

_WORD_END_PATTERN = re.compile("[^ ] ")
_DECODE_BATCH_SIZE = 128
_MATRIX_SLICE_BYTES = 2**16


class Window(NamedTuple):
    """A normalised text chunk from `start` to `end`, with context for any overlapping piece."""

    text: str
    start: int
    end: int


class PieceModel:
    """Tokenizer for normalised text, in which a plain space replaces the model's space marker."""

    def __init__(self, processor: SentencePieceProcessor, lattice: Lattice):
        self._processor = processor
        self._lattice = lattice
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)])
        )
        surfaces = [processor.decode([i]).encode() for i in range(len(processor))]
        for byte, byte_id in enumerate(self._byte_ids):
            surfaces[byte_id] = bytes([byte])
        pieces = processor.id_to_piece(list(range(len(processor))))
        for piece_id, piece in enumerate(pieces):
            if SPACE_MARK in piece:
                surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_prefix = self.normalize("a").removesuffix("a")
        self._words = WordCache(self._encode_words)

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    def encode(self, normalised: Sequence[str]) -> pa.ListArray:
        """Return each text's best-path ids. No piece spans a word's end, so words are cached."""
        data, offsets = get_utf8_buffers(pa.array(normalised, pa.large_string()))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        return self._words.encode(
            pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), words)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids into texts. Invalid UTF-8 bytes become replacement characters."""
        texts = []
        for batch_start in range(0, len(ids), _DECODE_BATCH_SIZE):
            batch = ids[batch_start : batch_start + _DECODE_BATCH_SIZE]
            flat_ids = batch.flatten().fill_null(-1).to_numpy()
            is_known = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
            surfaces = self._surfaces.take(
                np.where(is_known, flat_ids, self._lattice.unknown_id)
            )
            data, bounds = get_utf8_buffers(surfaces)
            bounds = bounds[
                lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            ]
            texts += (
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(bounds)
            )
        texts = [text.removeprefix(self._added_prefix) for text in texts]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def windows(self, normalised: str, chunk_chars: int) -> list[Window]:
        """Split into fixed-size chunks, even mid-word. The last chunk includes the remainder."""
        overlap = self._lattice.longest
        size = max(chunk_chars, overlap)
        starts = range(0, max(len(normalised) - size + 1, 1), size)
        windows = []
        for start, end in zip(starts, [*starts[1:], len(normalised)]):
            offset = max(start - overlap, 0)
            windows.append(
                Window(
                    normalised[offset : end + overlap - 1], start - offset, end - offset
                )
            )
        return windows

    def transfer_matrices(self, windows: Iterable[Window]) -> list[Matrix]:
        """Compute each chunk's best score from every start state to every end state.

        A piece belongs to the chunk it starts in. Whole words add a constant to every entry and
        cannot change the best path, so they are skipped. Identical chunks are computed only once.
        """
        trimmed = [_drop_whole_words(window) for window in windows]
        distinct = list(dict.fromkeys(trimmed))
        matrices = {}
        texts = pa.array([window.text for window in distinct], pa.string())
        for batch_slice in slice_by_bytes(texts, _MATRIX_SLICE_BYTES):
            matrices.update(
                zip(distinct[batch_slice], self._matrices(distinct[batch_slice]))
            )
        return [matrices[window] for window in trimmed]

    def _matrices(self, windows: list[Window]) -> list[Matrix]:
        lattice = self._lattice
        entries = [
            (i, state)
            for i, window in enumerate(windows)
            for state in self._states(window)
        ]
        texts = [
            windows[i].text[windows[i].start - before :] for i, (before, _) in entries
        ]
        first_len = np.array([before + after for _, (before, after) in entries])
        stop = np.array(
            [windows[i].end - windows[i].start + before for i, (before, _) in entries]
        )
        paths = lattice.forward(texts, first_len, stop)

        matrices: list[Matrix] = [
            {} if w.text else {START_STATE: {START_STATE: 0.0}} for w in windows
        ]
        for row, (i, entry_state) in enumerate(entries):
            start = paths.offsets[row]
            end = paths.offsets[row] + stop[row]
            prefix_score = paths.score[start : end - 1][
                paths.starts_run[start + 1 : end]
            ].sum()
            overlap_score = (
                paths.score[start + first_len[row] - 1] if first_len[row] else 0
            )
            scores = (
                paths.score[end - 1 : paths.offsets[row + 1]]
                + prefix_score
                - overlap_score
            )
            for after in np.flatnonzero(scores > -np.inf).tolist():
                before = int(lattice.lengths[paths.last[end - 1 + after]]) - after
                matrices[i].setdefault(entry_state, {})[before, after] = float(
                    scores[after]
                )
        return matrices

    def _states(self, window: Window) -> list[tuple[int, int]]:
        text, start, _ = window
        if start == 0:
            return [START_STATE] if text else []
        return [
            (before, after)
            for before in range(1, start + 1)
            for after in range(self._lattice.longest - before + 1)
            if before + after == 1
            or text[start - before : start + after] in self._lattice.ids
            if start + after < window.end
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Segment words, using UTF-8 byte fallback for out-of-vocabulary characters."""
        texts = words.to_pylist()
        pieces, ends = self._lattice.segment(texts)
        unknown = np.flatnonzero(pieces == self._lattice.unknown_id)
        joined = "".join(texts)
        unknown_bytes = [joined[pos].encode() for pos in ends[unknown].tolist()]
        counts = np.ones(len(pieces), np.int64)
        counts[unknown] = [len(char_bytes) for char_bytes in unknown_bytes]
        ids = np.repeat(pieces, counts)
        offsets = lengths_to_offsets(counts)
        fallback_ids = self._byte_ids[np.frombuffer(b"".join(unknown_bytes), np.uint8)]
        ids[concat_ranges(offsets[unknown], counts[unknown])] = fallback_ids
        word_starts = offsets[
            np.searchsorted(ends, lengths_to_offsets(pc.utf8_length(words).to_numpy()))
        ]
        return pa.ListArray.from_arrays(word_starts, pa.array(ids, pa.int32()))


def load_piece_model(model_file: str) -> PieceModel:
    """Load a unigram or BPE model. It must have byte fallback and no pieces that span words."""
    processor = SentencePieceProcessor(model_file=model_file)
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        processor.serialized_model_proto()
    )
    spec = proto.trainer_spec
    piece_types = proto.SentencePiece
    ids = {
        entry.piece.replace(SPACE_MARK, " "): piece_id
        for piece_id, entry in enumerate(proto.pieces)
        if entry.type == piece_types.NORMAL
    }
    if spec.model_type not in (spec.UNIGRAM, spec.BPE) or not spec.byte_fallback:
        raise ValueError(
            f"{model_file} is not a unigram or BPE model with byte fallback"
        )
    if any(
        entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for entry in proto.pieces
    ):
        raise ValueError(f"{model_file} has user-defined or unused pieces")
    if any(map(_WORD_END_PATTERN.search, ids)):
        raise ValueError(f"{model_file} has pieces that span the end of a word")
    scores = np.array([entry.score for entry in proto.pieces], np.float32)
    is_bpe = spec.model_type == spec.BPE
    return PieceModel(processor, Lattice(ids, scores, processor.unk_id(), is_bpe))


def _drop_whole_words(window: Window) -> Window:
    text, start, end = window
    if not (match := _WORD_END_PATTERN.search(text, start, end)):
        return window
    drop_start = match.end() - 1
    drop_end = len(text[: text.rindex(" ", start, end)].rstrip(" "))
    return Window(
        text[:drop_start] + text[drop_end:], start, end - (drop_end - drop_start)
    )
