"""Matrix-vector multiplication for sparse cross-products that may not fit on the driver."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.arrays import sum_arrays
from tarmac.regression.least_squares import NonUniqueSolutionError
from tarmac.runtime import ResultTooLargeError, checkpoint, collect_bounded

MAX_TERMS = 2_000_000
MAX_COLLECTED_ENTRIES = 500_000


class SparseTerms:
    """The terms of a `compute_sparse_products` result, sorted by block so the response is last.

    Up to `max_fetched` entries are collected to the driver. Larger matrices stay distributed, and
    each multiplication then runs a Spark job.
    """

    def __init__(
        self,
        entries: DataFrame,
        predictors: Sequence[str],
        max_fetched: int = MAX_COLLECTED_ENTRIES,
        max_terms: int = MAX_TERMS,
    ):
        entries = entries.groupBy("left", "right").agg(F.sum("value").alias("value"))
        try:
            self._stored, collected = None, collect_bounded(
                entries, max_fetched, "cross-products"
            )
        except ResultTooLargeError:
            self._stored = checkpoint(entries)
            diagonal_df = self._stored.where(F.col("left") == F.col("right"))
            collected = collect_bounded(
                diagonal_df, max_terms, "terms to hold on one machine"
            )
        if not collected.num_rows:
            raise NonUniqueSolutionError("there are no usable rows")

        terms = collected.to_pandas().query("left == right")
        terms = terms.assign(block=terms["left"].str.partition(":")[0].astype(int))
        terms = terms.sort_values(["block", "left"])
        self.labels = pd.Index(terms["left"])
        self.blocks = terms["block"].to_numpy()
        self.squares = terms["value"].to_numpy()
        self._fetched = _to_coo_arrays(collected, self.labels)
        if not self.squares[:-1].all():
            name = predictors[self.blocks[np.argmin(self.squares[:-1])]]
            raise NonUniqueSolutionError(f"the term {name} is zero in every row")

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the symmetric cross-product matrix by a vector with one element per label."""
        if self._stored is None:
            return _symmetric_matvec(*self._fetched, vector)
        labels = self.labels
        return sum_arrays(
            self._stored,
            lambda batch: _symmetric_matvec(*_to_coo_arrays(batch, labels), vector),
            vector.shape,
        )


def _to_coo_arrays(
    entries: pa.Table | pa.RecordBatch, labels: pd.Index
) -> tuple[np.ndarray, ...]:
    i, j = (labels.get_indexer(np.asarray(entries[side])) for side in ("left", "right"))
    return i, j, np.asarray(entries["value"])


def _symmetric_matvec(
    i: np.ndarray, j: np.ndarray, values: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    transpose_product = np.bincount(j, values * vector[i] * (i != j), len(vector))
    return np.bincount(i, values * vector[j], len(vector)) + transpose_product
