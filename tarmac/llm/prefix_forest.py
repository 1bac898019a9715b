"""Approximate nearest neighbour search using an LSH forest.

Each tree hashes a vector to a label with one sign bit for each of 56 random hyperplanes through the
shard's mean, and is stored as a sorted array of labels (Bawa, Condie and Ganesan, "LSH Forest",
2005). A query starts at its longest matching prefix in every tree. The prefix is then shortened in
all trees in lockstep, and the resulting candidates are ranked by exact distance.

The number of candidates is not capped. The search stops once any row closer than the current k-th
neighbour would have been found with the target probability (Aumüller et al., "PUFFINN", 2019),
continuing to the roots if necessary. The caller sets the recall, and the cost adapts to the data.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import concat_ranges
from tarmac.llm.vector_blocks import build_shards, search_shards, usable_vectors

# A label's top byte is its tree number, so one sorted array holds all trees. Tree numbers 0 and
# 255 are reserved for the sentinels at either end of the array.
_LABEL_BITS = 56
_MAX_TREES = 254
_SHARD_SCHEMA = "trees long, seed long, vectors binary, labels binary, rows binary"


def build_forest(
    rows: DataFrame,
    *,
    trees: int = 64,
    shard_rows: int = 2**14,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build an index with about `shard_rows` rows per shard. The result can be stored as Parquet.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored. Empty input produces an empty index.
    """
    if not 1 <= trees <= _MAX_TREES:
        raise ValueError(f"a forest has 1 to {_MAX_TREES} trees")

    def build_shard(vectors: np.ndarray) -> dict:
        centred = vectors - vectors.mean(axis=0)
        hyperplanes = _generate_hyperplanes(vectors.shape[1], trees, seed)
        batches = np.array_split(centred, math.ceil(len(centred) / 512))
        labels = np.concatenate(
            [_labels(batch, hyperplanes) for batch in batches]
        ).ravel()
        order = np.argsort(labels)
        arrays = {
            "vectors": vectors,
            "labels": labels[order],
            "rows": np.int32(order // trees),
        }
        return {"trees": trees, "seed": seed} | {
            k: v.tobytes() for k, v in arrays.items()
        }

    vectors_df = usable_vectors(rows, id_column, vector_column, non_zero=True)
    return build_shards(vectors_df, shard_rows, build_shard, _SHARD_SCHEMA)


def search_forest(
    forest: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank`, `vec_id`, `score` and `searched`. `score` is the exact Euclidean
    distance, with ties broken by the smaller id. Each true neighbour is found with probability at
    least `recall`; a value of 1 makes the search exact. `searched` is the fraction of the
    neighbour's shard that was scanned for the query.

    Each query is matched against all rows of the same dimension, excluding the row with its own id.
    If there are fewer than `k`, all are returned. Queries are filtered and deduplicated as in
    `build_forest`. The result is empty if there are no queries or no indexed rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    return search_shards(
        forest,
        usable_vectors(queries, id_column, vector_column, non_zero=True),
        lambda shard: _LshForest(shard, k, recall).search,
        "vec_id long, score double, searched double",
        F.asc("score"),
        k,
    )


def _generate_hyperplanes(dims: int, trees: int, seed: int) -> np.ndarray:
    """Generate hyperplanes using `RandomState`, so stored indexes work across NumPy versions."""
    return np.random.RandomState(seed).standard_normal((dims, trees * _LABEL_BITS))


def _labels(centred: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
    """Compute a label per vector and tree: the tree number followed by the vector's hash bits."""
    sign_bits = (centred @ hyperplanes > 0).reshape(len(centred), -1, _LABEL_BITS)
    labels = np.empty((*sign_bits.shape[:2], 8), np.uint8)
    labels[:, :, 0] = np.arange(1, sign_bits.shape[1] + 1)
    labels[:, :, 1:] = np.packbits(sign_bits, axis=2)
    return labels.view(">u8")[:, :, 0].astype(np.uint64)


def _to_polar(centred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its unit direction as float32."""
    radii = np.linalg.norm(centred, axis=-1)
    return radii, np.float32(centred / np.where(radii > 0, radii, 1)[..., None])


class _LshForest:
    """In-memory LSH forest for searching a single shard."""

    def __init__(self, shard: dict, k: int, recall: float):
        self._k = k
        self._recall = recall
        self._trees = shard["trees"]
        self._ids = np.frombuffer(shard["ids"], np.int64)
        self._vectors = np.frombuffer(shard["vectors"]).reshape(len(self._ids), -1)
        self._centre = self._vectors.mean(axis=0)
        self._radii, self._directions = _to_polar(self._vectors - self._centre)
        self._innermost, self._outermost = float(self._radii.min()), float(
            self._radii.max()
        )
        self._planes = _generate_hyperplanes(shard["dims"], self._trees, shard["seed"])
        min_sentinel, max_sentinel = np.array([[0], [2**64 - 1]], np.uint64)
        self._labels = np.concatenate(
            [min_sentinel, np.frombuffer(shard["labels"], np.uint64), max_sentinel]
        )
        self._rows = np.pad(np.frombuffer(shard["rows"], np.int32), 1)

    def search(self, query_id: int, query: np.ndarray) -> dict[str, np.ndarray]:
        labels = self._labels
        centred = query - self._centre
        query_labels, (radius, direction) = _labels(centred[None], self._planes)[
            0
        ], _to_polar(centred)
        unvisited = self._ids != query_id
        top_k = np.empty(0, np.int64)
        distances = np.empty(0)
        low = high = np.searchsorted(labels, query_labels)
        while True:
            # The labels adjacent to the scanned ranges have the longest remaining common prefix.
            differences = np.minimum(
                query_labels ^ labels[low - 1], query_labels ^ labels[high]
            )
            suffix_bits = int(differences.min()).bit_length()
            depth = _LABEL_BITS - suffix_bits
            can_stop = len(top_k) == self._k and suffix_bits > 0
            if (
                depth < 0
                or can_stop
                and self._is_sure(radius, distances[-1], depth + 1)
            ):
                break
            suffix_mask = np.uint64(2**suffix_bits - 1)
            next_low = np.searchsorted(labels, query_labels & ~suffix_mask)
            next_high = np.searchsorted(labels, query_labels | suffix_mask, "right")
            matched = np.zeros(len(unvisited), bool)
            matched[self._rows[concat_ranges(next_low, low - next_low)]] = True
            matched[self._rows[concat_ranges(high, next_high - high)]] = True
            candidates = np.flatnonzero(matched & unvisited)
            unvisited[candidates] = False
            candidates = self._contenders(radius, direction, candidates, distances)
            top_k, distances = self._nearest(query, candidates, top_k, distances)
            low, high = next_low, next_high
        searched_fraction = np.full(len(top_k), 1 - unvisited.mean())
        return {
            "vec_id": self._ids[top_k],
            "score": distances,
            "searched": searched_fraction,
        }

    def _contenders(self, radius, direction, candidates, distances) -> np.ndarray:
        """Return the candidates that could be in the top k, allowing for float32 rounding error."""
        if len(candidates) + len(distances) <= self._k:
            return candidates
        radii = self._radii.take(candidates)
        cosines = self._directions.take(candidates, axis=0) @ direction
        sq_distances = radius**2 + radii * (radii - 2 * radius * cosines)
        cutoff = np.partition(
            np.concatenate([sq_distances, distances**2]), self._k - 1
        )[self._k - 1]
        tolerance = (len(direction) + 4) * 2.0**-23 * (radius + self._outermost) ** 2
        return candidates[sq_distances <= cutoff + tolerance]

    def _nearest(
        self, query, candidates, top_k, distances
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact distances for the candidates and merge them into the current top k."""
        new_distances = np.sqrt(((self._vectors[candidates] - query) ** 2).sum(axis=1))
        rows = np.concatenate([top_k, candidates])
        distances = np.concatenate([distances, new_distances])
        order = np.lexsort((rows, distances))[: self._k]
        return rows[order], distances[order]

    def _is_sure(self, radius: float, distance: float, depth: int) -> bool:
        """Check whether `depth`-bit prefixes meet the recall target for rows within `distance`.

        The shard's minimum and maximum radii bound the angle between such a row and the query,
        measured from the centre. A hyperplane separates the two with probability angle / pi, and
        the row is found if its prefix matches in at least one tree.
        """
        tangent = math.sqrt(max(radius**2 - distance**2, 0))
        row_radius = min(max(tangent, self._innermost), self._outermost)
        if radius * row_radius == 0:
            return False
        cosine = (radius**2 + row_radius**2 - distance**2) / (2 * radius * row_radius)
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - collision_prob**depth) ** self._trees < 1 - self._recall
