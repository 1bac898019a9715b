"""Weighted shingles and their DartMinHash sketches (Christiani, "DartMinHash", 2020).

Each element's hash seeds random points ("darts") in a weight-rank plane. A dart hits a weighted set
if it falls below its element's weight in that set. Each dart maps to one sketch coordinate, and
each coordinate keeps its lowest-ranked hit. The probability that two sets keep the same dart equals
their weighted Jaccard similarity. Only low-ranked darts are generated, so a sketch costs about
elements + k log k steps instead of elements * k.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarmac.llm.batches import lengths_to_offsets, concat_ranges
from tarmac.llm.hashing import GOLDEN_RATIO_64, lower_case_words, mix64

# Poisson(1) lookup table for a unit-area cell's dart count, indexed by the top 16 bits of its hash.
_POISSON_CDF = np.cumsum(
    [1 / math.e / math.factorial(n_darts) for n_darts in range(12)]
)
_DART_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

_SKETCH_BATCH_SIZE = 64


class WeightedSets(NamedTuple):
    """Weighted sets: set `i` has the elements and weights from `offsets[i]` to `offsets[i + 1]`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Hash each text into shingles of `shingle_size` lowercase words, weighted by 1 + ln(count).

    Log scaling prevents a frequently repeated line from dominating the rest of the text.
    A text with fewer words, including an empty one, produces a single shingle.
    """
    hashes, offsets = lower_case_words(texts)
    elements, occurrences = [], []
    for start, end in pairwise(offsets.tolist()):
        shingles = np.ones(max(end - start - shingle_size + 1, 1), np.uint64)
        for position in range(start, min(start + shingle_size, end)):
            shingles *= GOLDEN_RATIO_64
            shingles += hashes[position : position + len(shingles)]
        shingles.sort()
        run_offsets = np.flatnonzero(
            np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
        )
        elements.append(shingles[run_offsets[:-1]])
        occurrences.append(run_offsets[1:] - run_offsets[:-1])
    weights = 1 + np.log(np.concatenate(occurrences))
    return WeightedSets(
        np.concatenate(elements),
        weights,
        lengths_to_offsets([len(shingle_set) for shingle_set in elements]),
    )


def compute_sketches(sets: WeightedSets, sketch_size: int) -> np.ndarray:
    """Hash the lowest-ranked dart per set and coordinate to one byte. Weights must be positive."""
    min_ranks = np.full((len(sets.offsets) - 1, sketch_size), np.inf)
    # At this expected dart count, about 5% of sets leave a coordinate empty and need another pass.
    rank_limits = sketch_size * (math.log(sketch_size) + 3) / sets.totals()
    pending = np.arange(len(rank_limits))
    while len(pending):
        for batch in np.array_split(
            pending, math.ceil(len(pending) / _SKETCH_BATCH_SIZE)
        ):
            for set_id, coordinate, rank in _iter_dart_hits(
                sets, batch, rank_limits, sketch_size
            ):
                np.minimum.at(
                    min_ranks.reshape(-1), set_id * sketch_size + coordinate, rank
                )
        pending = pending[min_ranks[pending].max(axis=1) > rank_limits[pending]]
        rank_limits *= 1.5
    return mix64(min_ranks.view(np.uint64)).astype(np.uint8)


def _iter_dart_hits(
    sets: WeightedSets, batch: np.ndarray, rank_limits: np.ndarray, sketch_size: int
) -> Iterator[tuple]:
    """Yield set id, coordinate and rank arrays covering all hits below the batch's rank limits.

    Both axes are split at 1, 3, 7 and so on. Each resulting region is divided into unit-area cells,
    narrower at high ranks and shorter at high weights, so that few darts are discarded.
    """
    sizes = np.diff(sets.offsets)[batch]
    indices = concat_ranges(sets.offsets[batch], sizes)
    set_id = np.repeat(batch, sizes)
    element = sets.elements[indices]
    weight = sets.weights[indices]
    limit = rank_limits[set_id]
    for weight_level in range(math.ceil(math.log2(weight.max() + 1))):
        weight_start = 2.0**weight_level - 1
        active = np.flatnonzero(weight > weight_start)
        for rank_level in count():
            rank_start = 2.0**rank_level - 1
            width = 2.0 ** (weight_level - rank_level)
            active = active[limit[active] > rank_start]
            if not len(active):
                break
            n_columns = np.int64(
                np.ceil((weight[active] - weight_start) / width).clip(
                    max=2.0**rank_level
                )
            )
            element_idx = np.repeat(active, n_columns)
            column = concat_ranges(0, n_columns)
            row = np.zeros_like(column)
            if weight_level:
                n_rows = np.int64(
                    np.ceil((limit[element_idx] - rank_start) * width).clip(
                        max=2.0**weight_level
                    )
                )
                element_idx = np.repeat(element_idx, n_rows)
                column = np.repeat(column, n_rows)
                row = concat_ranges(0, n_rows)
            cell_key = (column << 40) + (row << 16) + (weight_level << 8 | rank_level)
            cell_hashes = mix64(
                element[element_idx] + cell_key.view(np.uint64) * GOLDEN_RATIO_64
            )

            dart_counts = _DART_COUNT_TABLE.take((cell_hashes >> 48).view(np.int64))
            cell_idx = np.repeat(np.arange(len(cell_hashes)), dart_counts)
            dart_idx = np.arange(len(cell_idx)) - lengths_to_offsets(dart_counts).take(
                cell_idx
            )
            dart_hashes = mix64(
                cell_hashes.take(cell_idx) + dart_idx.view(np.uint64) * GOLDEN_RATIO_64
            ).view(np.int64)
            # A dart's hash encodes its rank and weight within the cell, and its sketch coordinate.
            element_idx = element_idx.take(cell_idx)
            rank = (
                rank_start
                + (row.take(cell_idx) + (dart_hashes & 0xFFFFFFF) * 2.0**-28) / width
            )
            dart_weight = (
                weight_start
                + (column.take(cell_idx) + (dart_hashes >> 28 & 0xFFFF) * 2.0**-16)
                * width
            )
            rank[dart_weight >= weight.take(element_idx)] = np.inf
            yield set_id.take(element_idx), (
                dart_hashes >> 44 & 0xFFFFF
            ) * sketch_size >> 20, rank
