"""Poisson bootstrap standard errors, with all resamples drawn in one scan.

A resample gives each row a Poisson(1) weight, so n duplicate rows have a total weight of
Poisson(n). Weights are therefore drawn only for distinct rows, regardless of the table's size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.arrays import sum_arrays
from tarmac.regression.design import Design
from tarmac.regression.least_squares import solve, solve_batched
from tarmac.regression.products import CrossProducts
from tarmac.runtime import get_task_slots

# Each distinct row is hashed to one of these random streams and has a fixed position in it, so its
# draws do not depend on the cluster or on how the input is partitioned.
_NUM_RANDOM_STREAMS = 4096


class BootstrapResult(NamedTuple):
    """Full-sample coefficients, with standard errors from the `n_used` non-singular resamples."""

    coefs: np.ndarray
    std_errors: np.ndarray
    n_used: int


def fit_bootstrap(
    df: DataFrame, design: Design, n_resamples: int, seed: int
) -> BootstrapResult:
    """Fit the model on the full sample and on `n_resamples` resamples.

    Standard errors are NaN if fewer than two resamples have a unique solution.
    """
    sums = _compute_resample_products(df, design, n_resamples, seed)
    coefs = solve(CrossProducts(design.names, sums[0], design.units))
    replicates = solve_batched(CrossProducts(design.names, sums[1:], design.units))
    replicates = replicates[~np.isnan(replicates).any(axis=1)]
    std_errors = (
        replicates.std(axis=0, ddof=1)
        if len(replicates) > 1
        else np.full(len(coefs), np.nan)
    )
    return BootstrapResult(coefs, std_errors, len(replicates))


def _compute_resample_products(
    df: DataFrame, design: Design, n_resamples: int, seed: int
) -> np.ndarray:
    """Return the cross-products of the full sample, followed by those of each resample."""
    size = len(design.terms) + 1
    i, j = np.triu_indices(size)
    # Each task populates its own copy, which preserves each stream's RNG state across batches.
    generators: dict[int, np.random.Generator] = {}

    def compute_batch_products(batch: pa.RecordBatch) -> np.ndarray:
        streams, counts, *values = (np.asarray(column) for column in batch.columns)
        weights = np.empty((batch.num_rows, n_resamples + 1))
        weights[:, 0] = counts
        for stream, start, n in zip(
            *np.unique(streams, return_index=True, return_counts=True)
        ):
            if stream not in generators:
                generators[stream] = np.random.default_rng([seed % 2**64, int(stream)])
            row_slice = slice(start, start + n)
            weights[row_slice, 1:] = generators[stream].poisson(
                counts[row_slice, None], (n, n_resamples)
            )
        z = np.column_stack(values)
        return weights.T @ (z[:, i] * z[:, j])

    values = [
        value.alias(f"z{index}") for index, value in enumerate(design.raw_values())
    ]
    partitioned_df = (
        design.patterns(df)
        .withColumn("_stream", F.pmod(F.xxhash64(*design.columns), _NUM_RANDOM_STREAMS))
        .repartition(get_task_slots(df.sparkSession), "_stream")
        .sortWithinPartitions("_stream", *design.columns)
        .select("_stream", "copies", *values)
    )
    upper_triangles = sum_arrays(
        partitioned_df, compute_batch_products, (n_resamples + 1, len(i))
    )
    sums = np.empty((n_resamples + 1, size, size))
    sums[:, i, j] = sums[:, j, i] = upper_triangles
    return sums
