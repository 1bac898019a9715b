"""Vectorised tokenisation and token hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tarmac.llm.batches import get_utf8_buffers

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LONG_TOKEN_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class HashedTokens(NamedTuple):
    """Token hashes for a batch of texts: text `i` has `hashes[offsets[i] : offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lower_case_words(texts: pa.Array) -> HashedTokens:
    """Lowercase the texts, split on whitespace and hash each non-empty token."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    data, offsets = get_utf8_buffers(words.flatten())
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = _hash_spans(data, offsets[non_empty], offsets[non_empty + 1])
    return HashedTokens(hashes, np.searchsorted(non_empty, words.offsets.to_numpy()))


def words_and_signs(texts: pa.Array) -> HashedTokens:
    """Hash runs of ASCII punctuation and runs of other visible characters, preserving case."""
    data, offsets = get_utf8_buffers(texts)
    is_visible = data > ord(" ")
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    in_word = is_letter | (data - np.uint8(ord("0")) < 10) | (data > 127)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[1:] != is_visible[:-1]) | (
        in_word[1:] != in_word[:-1]
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_visible)
    ends = np.flatnonzero(is_boundary[1:] & is_visible) + 1
    return HashedTokens(
        _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash short spans in vectorised eight-byte steps, and the rare long spans individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_bytes = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_TOKEN_BYTES, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            uint64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + next_bytes)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes
