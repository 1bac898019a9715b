"""Cross-products of a wide design matrix stored as an array column.

Each task multiplies whole Arrow batches with NumPy and emits a single partial matrix. Spark then
sums the partial matrices element-wise.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import is_finite
from tarmac.operators.arrays import MAX_ARRAY_SIZE, sum_arrays_per_partition, sum_arrays
from tarmac.regression.design import INTERCEPT
from tarmac.regression.products import CrossProducts


@dataclass(frozen=True)
class VectorDesign:
    """A model whose terms are an intercept and the elements of a feature array column.

    A row is valid if its response is finite and it has exactly `width` features, all finite.
    """

    response: str
    features: str
    width: int

    @property
    def names(self) -> list[str]:
        return [INTERCEPT, *(f"f{index}" for index in range(self.width))]

    def candidates(self, df: DataFrame) -> DataFrame:
        """Select the features and response of rows with `width` features and a finite response."""
        response = F.col(self.response).cast("double")
        is_candidate = (F.size(self.features) == self.width) & is_finite(response)
        return df.filter(is_candidate).select(
            F.col(self.features).cast("array<double>"), response
        )

    def usable_vectors(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the vector z = [1, *features, response] for each valid row in the batch."""
        vectors = np.ones((batch.num_rows, self.width + 2))
        vectors[:, 1:-1] = np.asarray(batch.column(0).flatten()).reshape(
            len(vectors), self.width
        )
        vectors[:, -1] = np.asarray(batch.column(1))
        return vectors[np.isfinite(vectors).all(axis=1)]


def compute_product_entries(
    df: DataFrame, design: VectorDesign, max_block_size: int = MAX_ARRAY_SIZE
) -> DataFrame:
    """Compute all cross-products as (`i`, `j`, `value`) rows, including zeros.

    Supports vectors of any width because the matrix stays distributed. Each scan computes one block
    of matrix rows with up to `max_block_size` entries.
    """
    size = design.width + 2
    candidates_df = design.candidates(df)
    rows_per_block = max(1, max_block_size // size)

    def compute_row_block(start: int) -> DataFrame:
        def multiply(batch: pa.RecordBatch) -> np.ndarray:
            vectors = design.usable_vectors(batch)
            return vectors[:, start : start + rows_per_block].T @ vectors

        entries = sum_arrays_per_partition(
            candidates_df, multiply, min(rows_per_block, size - start) * size
        )
        return entries.select(F.col("slot") + start * size, "value")

    zeros_df = df.sparkSession.range(size**2).select("id", F.lit(0.0).alias("value"))
    entries = reduce(
        DataFrame.union,
        map(compute_row_block, range(0, size, rows_per_block)),
        zeros_df,
    )
    index_columns = [
        F.expr(f"INT(id DIV {size})").alias("i"),
        F.expr(f"INT(id % {size})").alias("j"),
    ]
    return entries.groupBy(*index_columns).agg(F.sum("value").alias("value"))


def sum_block_products(
    candidates_df: DataFrame,
    design: VectorDesign,
    transform: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum B'B over all batches, where B is `transform` applied to the batch's valid z vectors."""

    def multiply(batch: pa.RecordBatch) -> np.ndarray:
        block = transform(design.usable_vectors(batch))
        return block.T @ block

    return sum_arrays(candidates_df, multiply, (size, size))


def compute_vector_products(
    df: DataFrame, design: VectorDesign, origin: np.ndarray | float = 0.0
) -> CrossProducts:
    """Compute the cross-products of the valid rows after subtracting `origin` from each z."""
    size = design.width + 2
    sums = sum_block_products(design.candidates(df), design, lambda z: z - origin, size)
    return CrossProducts(design.names, sums, np.ones(size - 1))


def compute_shifted_vector_products(
    df: DataFrame, design: VectorDesign
) -> tuple[CrossProducts, np.ndarray]:
    """Shift the data by an arbitrary valid row and return the cross-products and that origin.

    The shift only affects the fitted intercept, which `unshift_coefs` restores. It avoids
    catastrophic cancellation for predictors with a large mean and small variance, and makes
    constant predictors exactly zero.
    """
    origin = np.zeros(design.width + 2)
    if (
        reference_row := design.candidates(df)
        .filter(F.forall(design.features, is_finite))
        .first()
    ):
        origin[1:] = [*reference_row[0], reference_row[1]]
    return compute_vector_products(df, design, origin), origin


def unshift_coefs(coefs: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Convert coefficients fitted on data shifted by `origin` back to the original coordinates."""
    return np.r_[coefs[0] + origin[-1] - coefs @ origin[:-1], coefs[1:]]
