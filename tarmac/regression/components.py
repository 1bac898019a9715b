"""Principal component analysis (PCA) of standardised vectors, using single-scan cross-products."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.custom import map_batches
from tarmac.regression.vectors import VectorDesign, compute_shifted_vector_products
from tarmac.runtime import create_local_df


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. `loadings` has one row per feature and one column per component."""

    means: np.ndarray
    deviations: np.ndarray
    eigenvalues: np.ndarray
    loadings: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per `component` (1-based) and feature position `pos` (0-based)."""
        rows = [
            (
                n + 1,
                self.eigenvalues[n],
                pos,
                self.means[pos],
                self.deviations[pos],
                loading,
            )
            for (pos, n), loading in np.ndenumerate(self.loadings)
        ]
        schema = "component int, eigenvalue double, pos int, mean double, sd double, loading double"
        return create_local_df(spark, rows, schema).coalesce(1)

    def scores(self, df: DataFrame, key: str, column: str) -> DataFrame:
        """Return `key`, `component` and `score` for each finite vector of the expected length."""
        means, (n_features, n_components) = self.means, self.loadings.shape
        weights = self.loadings * _safe_reciprocal(self.deviations)[:, None]

        def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            vectors = np.asarray(batch[column].flatten(), dtype=float).reshape(
                len(batch), n_features
            )
            valid_indices = np.flatnonzero(np.isfinite(vectors).all(axis=1))
            yield pa.record_batch(
                {
                    key: batch[key].take(np.repeat(valid_indices, n_components)),
                    "component": np.tile(
                        np.arange(1, n_components + 1), len(valid_indices)
                    ),
                    "score": ((vectors[valid_indices] - means) @ weights).ravel(),
                }
            )

        schema = f"{df.select(key).schema.toDDL()}, component int, score double"
        return map_batches(
            df.select(key, column).filter(F.size(column) == n_features),
            score_batch,
            schema,
        )


def fit_pca(
    df: DataFrame, column: str, n_features: int, n_components: int
) -> PrincipalComponents:
    """Fit the top `n_components` components on vectors of exactly `n_features` values, all finite.

    Features are standardised by their population mean and standard deviation, and constant features
    become 0. Signs are chosen so that each component's largest-magnitude loading is positive.
    """
    if not 1 <= n_components <= n_features:
        raise ValueError(
            f"vectors of {n_features} entries have 1 to {n_features} components"
        )
    vectors_df = df.select(F.col(column).alias("vector"), F.lit(0.0).alias("none"))
    products, shift = compute_shifted_vector_products(
        vectors_df, VectorDesign("none", "vector", n_features)
    )
    moments = products.sums[:-1, :-1] / max(products.n, 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    std_devs = np.sqrt(np.diag(covariance).clip(0))

    scales = _safe_reciprocal(std_devs)
    eigenvalues, loadings = np.linalg.eigh(covariance * np.outer(scales, scales))
    eigenvalues = eigenvalues[::-1][:n_components]
    loadings = loadings[:, ::-1][:, :n_components]
    signs = np.sign(loadings[np.abs(loadings).argmax(axis=0), np.arange(n_components)])
    return PrincipalComponents(
        shift[1:-1] + moments[0, 1:], std_devs, eigenvalues, loadings * signs
    )


def _safe_reciprocal(std_devs: np.ndarray) -> np.ndarray:
    return np.divide(1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)
