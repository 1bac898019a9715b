"""Exact top-k inner product search over a bit-sliced index.

Each shard stores one row bitmap per bit of each quantised component. A query shifts those bitmaps
by the set bits of its own components and sums them with carry-save adders. This yields bit-sliced
scores for all rows, 64 rows per machine word. The top rows are then selected starting from the most
significant slice (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.vector_blocks import build_shards, search_shards, usable_vectors

_SHARD_SCHEMA = "scale double, width long, lowest binary, slices binary"


def build_bit_slices(
    rows: DataFrame,
    *,
    scale: float = 256,
    shard_rows: int = 2**15,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build an index of floor(`scale` * x) for each component x. It can be stored as Parquet.

    Null ids, null vectors and vectors with a null or non-finite component are skipped; zero vectors
    are indexed. Rows are deduplicated by id, keeping the smallest vector.
    Other columns are ignored, and empty input produces an empty index.
    """

    def build_shard(vectors: np.ndarray) -> dict:
        quantised = _quantise(vectors, scale)
        minima = quantised.min(axis=0)
        deltas = np.ascontiguousarray((quantised - minima).T)
        width = int(deltas.max(initial=0)).bit_length()
        slices = b"".join(
            _pack_bitmap(deltas >> bit & 1 > 0).tobytes() for bit in range(width)
        )
        return {
            "scale": float(scale),
            "width": width,
            "lowest": minima.tobytes(),
            "slices": slices,
        }

    return build_shards(
        usable_vectors(rows, id_column, vector_column),
        shard_rows,
        build_shard,
        _SHARD_SCHEMA,
    )


def search_bit_slices(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` integer inner products: `query_id`, `rank`, `vec_id`, `score`.

    Ties are broken by ascending id. A query is scored against all rows of the same dimension except
    the row with its own id; if there are fewer than `k`, all are returned. Queries are filtered and
    quantised like the indexed rows. The result is empty if either input is empty. A score that
    overflows 64 bits raises an error instead of wrapping around.
    """
    if k < 1:
        raise ValueError("k must be positive")
    return search_shards(
        index,
        usable_vectors(queries, id_column, vector_column),
        lambda shard: _BitSlicedIndex(shard, k).search,
        "vec_id long, score long",
        F.desc("score"),
        k,
    )


def _quantise(vectors: np.ndarray, scale: float) -> np.ndarray:
    values = np.floor(scale * vectors)
    if np.abs(values).max(initial=0) >= 2.0**62:
        raise OverflowError(
            "a quantised component does not fit into 62 bits; lower the scale"
        )
    return values.astype(np.int64)


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    return np.packbits(np.pad(mask, padding), axis=-1, bitorder="little").view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight in place; return the sum slice and carries for the next bit."""
    carries = []
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        partial_sum = a ^ b
        a &= b
        a |= np.bitwise_and(partial_sum, c, out=b)
        c ^= partial_sum
        carries.append(a)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), carries


class _BitSlicedIndex:
    """A single index shard, deserialised for searching."""

    def __init__(self, shard: dict, k: int):
        self._k = k
        self._scale = shard["scale"]
        self._width = shard["width"]
        self._ids = np.frombuffer(shard["ids"], np.int64)
        self._lowest = np.frombuffer(shard["lowest"], np.int64).tolist()
        self._words = -(-len(self._ids) // 64)
        shape = (self._width, shard["dims"], self._words)
        slices = np.frombuffer(shard["slices"], "<u8").reshape(shape)
        # Negative query weights use the complemented slices, so only positive terms are added.
        self._slices = np.concatenate([slices, ~slices], axis=1)

    def search(self, query_id: int, query: np.ndarray) -> dict[str, np.ndarray]:
        weights = _quantise(query, self._scale)
        score_slices = self._weighted_sum(weights)
        rows = self._top_rows(score_slices, _pack_bitmap(self._ids != query_id))
        max_delta = 2**self._width - 1
        base = sum(
            q * (low + max_delta * (q < 0))
            for q, low in zip(weights.tolist(), self._lowest)
        )
        bits = score_slices[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(
            1
        )
        scores = [
            base + sum(b << shift for shift, b in enumerate(row))
            for row in bits.T.tolist()
        ]
        return {"vec_id": self._ids[rows], "score": np.array(scores, np.int64)}

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return all rows' score slices, least significant first, excluding a constant offset."""
        magnitudes = np.abs(weights)
        operands = np.arange(len(weights)) + len(weights) * (weights < 0)
        shifts = range(int(magnitudes.max(initial=0)).bit_length())
        operands_by_shift = [operands[magnitudes >> shift & 1 > 0] for shift in shifts]
        score_slices, carries = [], []
        while carries or len(score_slices) < self._width + len(operands_by_shift) - 1:
            bit_position = len(score_slices)
            terms = [
                self._slices[bit_position - shift].take(indices, axis=0)
                for shift, indices in enumerate(operands_by_shift)
                if 0 <= bit_position - shift < self._width
            ]
            empty = np.empty((0, self._words), np.uint64)
            bit_slice, carries = _add_bitmaps(np.concatenate([empty, *terms, *carries]))
            score_slices.append(bit_slice)
        return np.array(score_slices, np.uint64).reshape(len(score_slices), self._words)

    def _top_rows(self, score_slices: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the top-k candidate row indices, scanning from the most significant slice."""
        confirmed = np.zeros_like(candidates)
        tied = candidates
        for bit_slice in score_slices[::-1]:
            tentative = confirmed | tied & bit_slice
            if np.bitwise_count(tentative).sum() > self._k:
                tied = tied & bit_slice
            else:
                confirmed, tied = tentative, tied & ~bit_slice
        top_rows = _bitmap_to_indices(confirmed)
        # The remaining tied rows have equal scores and are already sorted by id.
        return np.concatenate(
            [top_rows, _bitmap_to_indices(tied)[: self._k - len(top_rows)]]
        )
