"""Near-duplicate matching criteria, and clustering of a bounded set of texts within one task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tarmac.llm.batches import (
    lengths_to_offsets,
    slice_by_bytes,
    concat_ranges,
    get_utf8_buffers,
)
from tarmac.llm.darts import WeightedSets, build_weighted_shingles, compute_sketches

_SLICE_BYTES = 2**20
_MAX_TRIAL_SIZE = 256


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingles have a weighted Jaccard similarity of at least `threshold`.

    A pair is compared exactly only if its sketches match on a full LSH band and their overall
    agreement is near or above the threshold. With the defaults, the false negative rate is 1 in
    10,000 at similarity 0.8 and 1 in 10**10 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 1 <= self.band_width <= 8:
            raise ValueError(
                "threshold must be above 0 and at most 1, and band_width from 1 to 8"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a sketch for each text, with one byte per coordinate."""
        batches = (
            compute_sketches(
                build_weighted_shingles(texts[row_slice], self.shingle_words),
                self.bands * self.band_width,
            )
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES)
        )
        return pa.array(
            [sketch.tobytes() for batch in batches for sketch in batch], pa.binary()
        )

    def link(self, rows: pa.Table, labels: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Merge the clusters of near-duplicate rows, keeping the smallest label.

        `rows` must have `text` and `sketch` columns. Pairs with the same `sides` value or already
        in the same cluster are skipped. The most likely candidates are checked first, so a row in
        a dense cluster needs only one exact comparison.
        """
        sketches = get_utf8_buffers(rows["sketch"].combine_chunks())[0].reshape(
            len(rows), -1
        )
        padding = [(0, 0), (0, 0), (0, 8 - self.band_width)]
        bands = np.pad(sketches.reshape(len(rows), self.bands, -1), padding).view(
            np.uint64
        )[..., 0]
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / sketches.shape[1])
        min_agreement = (self.threshold - 4.5 * std_error) * sketches.shape[1]
        jaccard = _ExactSimilarity(
            build_weighted_shingles(rows["text"].combine_chunks(), self.shingle_words)
        )

        labels = labels.copy()
        for row in range(1, len(rows)):
            candidates = np.flatnonzero(
                (labels[:row] != labels[row]) & (sides[:row] != sides[row])
            )
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            agreement = (sketches[candidates] == sketches[row]).sum(
                axis=1, dtype=np.int16
            )
            candidates = candidates[
                np.argsort(-agreement)[: np.sum(agreement >= min_agreement)]
            ]
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                matches = batch[jaccard.between(row, batch) >= self.threshold - 1e-9]
                if len(matches):
                    labels_to_merge = np.append(labels[matches], labels[row])
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                    candidates = candidates[labels[candidates] != labels[row]]
                batch_size = min(16 * batch_size, _MAX_TRIAL_SIZE)
        return labels


class _ExactSimilarity:
    """Exact weighted Jaccard similarity: sum of minimum weights / sum of maximum weights."""

    def __init__(self, weighted_sets: WeightedSets):
        self._bags = weighted_sets
        self._totals = weighted_sets.totals()
        self._sizes = np.diff(weighted_sets.offsets)
        distinct, self._numbers = np.unique(weighted_sets.elements, return_inverse=True)
        self._dense = np.zeros(len(distinct))

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        _, weights, offsets = self._bags
        row_span = slice(offsets[row], offsets[row + 1])
        candidate_positions = concat_ranges(
            offsets[candidates], self._sizes[candidates]
        )
        self._dense[self._numbers[row_span]] = weights[row_span]
        min_weights = np.minimum(
            self._dense.take(self._numbers.take(candidate_positions)),
            weights.take(candidate_positions),
        )
        self._dense[self._numbers[row_span]] = 0
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(self._sizes[candidates])[:-1]
        )
        return intersection / (
            self._totals[row] + self._totals[candidates] - intersection
        )
