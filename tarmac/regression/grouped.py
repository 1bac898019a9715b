"""Models built on per-key cross-products, scaling to millions of keys.

Each key's rows are partially aggregated across all tasks. Only its matrix is collected into a single
row, and tasks process the matrices in batches, which handles both skewed and high-cardinality keys.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.arrays import sum_arrays
from tarmac.operators.custom import map_batches
from tarmac.operators.groups import sort_aggregate
from tarmac.regression.design import Design
from tarmac.regression.least_squares import invert_gram_matrix, solve, solve_batched
from tarmac.regression.products import (
    CrossProducts,
    aggregate_cell_sums,
    products_from_cells_distributed,
    get_sum_column_name,
)
from tarmac.runtime import checkpoint

# Limits the keys a task processes at once by their total number of cross-products.
_SUMS_PER_STEP = 1_000_000


class ClusteredFit(NamedTuple):
    coefs: np.ndarray
    std_errors: np.ndarray
    n: int
    n_clusters: int


def fit_by_key(df: DataFrame, design: Design, keys: Sequence[str]) -> DataFrame:
    """Fit one model per key and return `coef` and the key's row count `n` per key and `term`.

    `coef` is null if the key's fit is not unique.
    """

    def fit_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for groups, products in _iter_group_products(batch, design):
            coefs = solve_batched(products).ravel()
            group_indices = np.repeat(np.arange(groups.num_rows), len(products.names))
            yield pa.record_batch(
                {
                    **{key: groups[key].take(group_indices) for key in keys},
                    "term": products.names * groups.num_rows,
                    "coef": pa.array(coefs, mask=np.isnan(coefs)),
                    "n": products.sums[group_indices, 0, 0],
                }
            )

    schema = f"{df.select(*keys).schema.toDDL()}, term string, coef double, n long"
    return map_batches(
        _collect_entries_by_key(aggregate_cell_sums(df, design, keys), design, keys),
        fit_batch,
        schema,
    )


def fit_clustered(df: DataFrame, design: Design, keys: Sequence[str]) -> ClusteredFit:
    """Fit a pooled model with cluster-robust standard errors, clustered by `keys`.

    Uses the sandwich estimator of Liang and Zeger (1986) with a G / (G - 1) correction for G
    clusters, computed in one scan. The standard errors are NaN if there is only one cluster.
    """
    cells = checkpoint(aggregate_cell_sums(df, design, keys))
    pooled_products = products_from_cells_distributed(cells, design)
    coefs = solve(pooled_products)
    gram_inverse = invert_gram_matrix(pooled_products)

    def sum_squared_influence(batch: pa.RecordBatch) -> np.ndarray:
        sum_squares = np.zeros(len(coefs))
        for _, products in _iter_group_products(batch, design):
            cluster_scores = products.matrix[:, :-1] @ np.append(-coefs, 1.0)
            sum_squares += ((cluster_scores @ gram_inverse) ** 2).sum(axis=0)
        return np.append(sum_squares, batch.num_rows)

    sums = sum_arrays(
        _collect_entries_by_key(cells, design, keys),
        sum_squared_influence,
        (len(coefs) + 1,),
    )
    n_clusters = int(sums[-1])
    correction = n_clusters / (n_clusters - 1) if n_clusters > 1 else np.nan
    return ClusteredFit(
        coefs, np.sqrt(sums[:-1] * correction), pooled_products.n, n_clusters
    )


def _collect_entries_by_key(
    cells: DataFrame, design: Design, keys: Sequence[str]
) -> DataFrame:
    """Aggregate any number of cells into one list of upper-triangular matrix entries per key."""
    size = len(design.terms) + 1
    response_measure = len(design.numeric) + 1
    # (index, measure) for each non-zero term in a cell. Baseline levels have a null index.
    active_terms = [(F.lit(measure), measure) for measure in range(response_measure)]
    for factor, offset in zip(design.factors, design.factor_offsets()):
        active_terms.append((F.nullif(factor.checked_position(), F.lit(0)) + offset, 0))
    active_terms.append((F.lit(size - 1), response_measure))

    indexed = cells.withColumn("_index", F.array(*[index for index, _ in active_terms]))
    entries = [
        f"struct(_index[{i}] * {size} + _index[{j}] AS _slot, {get_sum_column_name(a, b)} AS _value)"
        for (i, (_, a)), (j, (_, b)) in combinations_with_replacement(
            enumerate(active_terms), 2
        )
    ]
    sums = (
        indexed.select(*keys, F.expr(f"inline(array({', '.join(entries)}))"))
        .filter(F.isnotnull("_slot"))
        .groupBy(*keys, "_slot")
        .agg(F.sum("_value").alias("_value"))
    )
    return sort_aggregate(
        sums, keys, _entries=F.collect_list(F.struct("_slot", "_value"))
    )


def _iter_group_products(
    batch: pa.RecordBatch, design: Design
) -> Iterator[tuple[pa.RecordBatch, CrossProducts]]:
    """Yield chunks of a batch of collected entries, each with one cross-product matrix per row."""
    size = len(design.terms) + 1
    chunk_size = max(1, _SUMS_PER_STEP // size**2)
    for start in range(0, batch.num_rows, chunk_size):
        groups = batch.slice(start, chunk_size)
        group_indices = np.repeat(
            np.arange(len(groups)), np.asarray(groups["_entries"].value_lengths())
        )
        flat_indices, values = (
            np.asarray(field) for field in groups["_entries"].flatten().flatten()
        )
        sums = np.zeros((len(groups), size, size))
        i, j = np.divmod(flat_indices, size)
        sums[group_indices, i, j] = sums[group_indices, j, i] = values
        yield groups, CrossProducts(design.names, sums, design.units)
