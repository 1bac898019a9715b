"""Word-level caching that tokenises each distinct word once rather than once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarmac.llm.batches import lengths_to_offsets, slice_by_bytes, get_utf8_buffers

ID_LIST_TYPE = pa.list_(pa.int32())

# Bytes of text to pass to `WordCache.encode` per call.
SLICE_BYTES = 4 * 2**20

_NEW_WORDS_BYTES = 2**16


def encode_distinct_words(
    texts: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Return the token ids for each list of words, calling `encode` on distinct words only."""
    dict_encoded = texts.flatten().cast(pa.string()).dictionary_encode()
    ids_per_word = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    text_offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(text_offsets), ids_per_word.values
    )


class WordCache:
    """Token id cache for a tokenizer that encodes each word independently of its context.

    Preallocates 40 bytes per word for `max_words` words. When full, it evicts the most recently
    added half of its entries, since frequent words tend to be cached first.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], max_words: int = 1_400_000
    ):
        self._encode_words = encode_words
        self._max_words = max_words
        self._spellings = _RaggedBuffer(max_words, 12 * max_words, np.uint8)
        self._ids = _RaggedBuffer(max_words, 5 * max_words, np.int32)
        self._count = 0

    def __reduce__(self):
        """Pickle the configuration only, without the cached entries."""
        return WordCache, (self._encode_words, self._max_words)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids for texts given as lists of words."""
        pa.default_memory_pool().release_unused()
        return encode_distinct_words(texts, self._ids_of)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        word_buffers = self._spellings.first(self._count)
        id_buffers = self._ids.first(self._count)
        cached_words = pa.StringArray.from_buffers(
            self._count, *map(pa.py_buffer, word_buffers)
        )
        input_indices = pc.index_in(cached_words, value_set=words)
        hits = input_indices.drop_null().to_numpy()
        id_chunks = [
            pa.ListArray.from_arrays(*id_buffers).filter(input_indices.is_valid())
        ]

        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        for chunk_slice in slice_by_bytes(new_words, _NEW_WORDS_BYTES):
            id_chunks.append(self._encode_words(new_words[chunk_slice]))
            self._remember(new_words[chunk_slice], id_chunks[-1])
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        id_buffers = ids.flatten().to_numpy(), lengths_to_offsets(
            ids.value_lengths().to_numpy()
        )
        for index in (self._count, self._count // 2):
            if self._spellings.fit(index, *get_utf8_buffers(words)) and self._ids.fit(
                index, *id_buffers
            ):
                self._spellings.put(index, *get_utf8_buffers(words))
                self._ids.put(index, *id_buffers)
                self._count = index + len(words)
                return


class _RaggedBuffer:
    """Fixed-capacity buffer of variable-length sequences, stored as flat values and offsets."""

    def __init__(self, max_sequences: int, max_values: int, dtype: type):
        self._offsets = np.zeros(max_sequences + 1, np.int32)
        self._values = np.empty(max_values, dtype)

    def first(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        return self._offsets[: count + 1], self._values[: self._offsets[count]]

    def fit(self, index: int, values: np.ndarray, offsets: np.ndarray) -> bool:
        has_capacity = len(values) <= len(self._values) - self._offsets[index]
        return has_capacity and index + len(offsets) <= len(self._offsets)

    def put(self, index: int, values: np.ndarray, offsets: np.ndarray) -> None:
        start = self._offsets[index]
        self._values[start : start + len(values)] = values
        self._offsets[index : index + len(offsets)] = start + offsets
