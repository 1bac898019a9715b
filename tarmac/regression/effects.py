"""Coordinate descent for factors with thousands or millions of levels.

The levels of a factor are mutually exclusive, so updating all its coefficients as one block is
equivalent to updating them sequentially. The updates need only the sparse cross-products (level
co-occurrence counts), so the table is scanned once regardless of the number of sweeps.

The *wide* factor, the one with the highest cardinality, stays distributed and is updated with one
Spark job per sweep. Only the coefficients of the remaining *narrow* terms are held on the driver.
If there are too many of those as well, the whole fit runs distributed.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.arrays import sum_arrays
from tarmac.operators.groups import sort_aggregate
from tarmac.operators.joins import join_lookup
from tarmac.regression.descent import StoppingCriteria
from tarmac.regression.design import INTERCEPT, Design
from tarmac.regression.least_squares import NonUniqueSolutionError
from tarmac.regression.sparse import (
    LABELLED_COEFS_SCHEMA,
    decode_term_labels,
    compute_sparse_products,
)
from tarmac.regression.sparse_terms import MAX_COLLECTED_ENTRIES, MAX_TERMS, SparseTerms
from tarmac.runtime import (
    ResultTooLargeError,
    checkpoint,
    create_local_df,
    make_scratch_path,
)
from tarmac.sources.folders import write_parquet

log = logging.getLogger(__name__)


def fit_effects(
    df: DataFrame,
    design: Design,
    criteria: StoppingCriteria = StoppingCriteria(),
    bundles: Sequence[Sequence[str]] = (),
    max_fetched: int = MAX_COLLECTED_ENTRIES,
    max_narrow: int = MAX_TERMS,
) -> DataFrame:
    """Fit the model and return `predictor`, `level`, `coef` and the `sweeps` count for each term.

    See `compute_sparse_products` for the levels and for `bundles`. If the narrow terms have more
    than `max_fetched` cross-products, those stay distributed too, costing one job per update. If
    there are more than `max_narrow` narrow terms, all coefficients stay distributed. Neither limit
    affects the result.
    """
    predictors = [INTERCEPT, *design.columns[:-1]]
    entries, wide_block = compute_sparse_products(df, design, bundles)
    is_wide = F.col("left").startswith(f"{wide_block}:") | F.col("right").startswith(
        f"{wide_block}:"
    )
    try:
        narrow = SparseTerms(
            entries.where(~is_wide), predictors, max_fetched, max_narrow
        )
    except ResultTooLargeError:
        coefs, sweeps = _run_distributed_descent(entries, predictors, criteria)
    else:
        wide = _WideFactor(entries.where(is_wide), wide_block, narrow.labels)
        coefs, sweeps = _run_descent(
            narrow, wide, wide_block, len(predictors), criteria
        )
    return decode_term_labels(coefs, predictors).withColumn("sweeps", F.lit(sweeps))


def _run_descent(
    narrow: SparseTerms,
    wide: "_WideFactor",
    wide_block: int,
    n_blocks: int,
    criteria: StoppingCriteria,
) -> tuple[DataFrame, int]:
    """Run block coordinate descent and return each term's `label` and `coef`, and the sweep count.

    The response is the last narrow term, with its coefficient fixed at -1. Multiplying a term's
    cross-products by the coefficients then gives the gradient of the squared error, which each
    update sets to zero.
    """
    coefs = np.append(np.zeros(len(narrow.labels) - 1), -1.0)

    def update_block(block: int) -> float:
        if block == wide_block:
            return wide.update(coefs)
        in_block = narrow.blocks == block
        deltas = (narrow.times(coefs) + wide.explained)[in_block] / narrow.squares[
            in_block
        ]
        coefs[in_block] -= deltas
        return float(np.abs(deltas).sum())

    for sweeps in range(1, criteria.max_sweeps + 1):
        if _has_converged(sweeps, sum(map(update_block, range(n_blocks))), criteria):
            break
    wide_df = wide.coefs()
    narrow_rows = zip(narrow.labels[:-1], coefs)
    return (
        create_local_df(wide_df.sparkSession, narrow_rows, LABELLED_COEFS_SCHEMA).union(
            wide_df
        ),
        sweeps,
    )


def _run_distributed_descent(
    entries: DataFrame, predictors: list[str], criteria: StoppingCriteria
) -> tuple[DataFrame, int]:
    """Run block coordinate descent with all coefficients in a DataFrame, costing a join per update."""
    left, right = F.col("left"), F.col("right")
    entries = entries.groupBy("left", "right").agg(F.sum("value").alias("value"))
    entries = checkpoint(
        entries.union(entries.where(left != right).select(right, left, "value"))
    )
    is_predictor = F.col("label") != f"{len(predictors)}:"
    terms = entries.where(left == right).select(left, "value").toDF("label", "square")
    terms = terms.withColumn("coef", F.when(is_predictor, 0.0).otherwise(-1.0))
    if zero_term := terms.where(is_predictor & (F.col("square") == 0)).first():
        raise NonUniqueSolutionError(
            f"the term {predictors[int(zero_term.label[:-1])]} is zero in every row"
        )

    for sweeps in range(1, criteria.max_sweeps + 1):
        terms = terms.withColumn("before", F.col("coef"))
        for block in range(len(predictors)):
            block_entries = entries.where(
                left.startswith(f"{block}:")
            ).withColumnRenamed("right", "label")
            products = join_lookup(
                block_entries, terms.select("label", "coef"), ["label"], "inner"
            )
            gradient = F.sum(F.col("value") * F.col("coef")).alias("slope")
            gradients = products.groupBy(left.alias("label")).agg(gradient)
            updated_coef = F.col("coef") - F.coalesce(
                F.col("slope") / F.col("square"), F.lit(0.0)
            )
            terms = (
                terms.join(gradients, "label", "left")
                .withColumn("coef", updated_coef)
                .drop("slope")
            )
            terms = write_parquet(
                terms, make_scratch_path(entries.sparkSession, "coefs")
            )
        if _has_converged(
            sweeps, terms.agg(F.expr("sum(abs(coef - before))")).first()[0], criteria
        ):
            break
    return terms.where(is_predictor).select("label", "coef"), sweeps


def _has_converged(sweeps: int, change: float, criteria: StoppingCriteria) -> bool:
    log.info("sweep %d changed the fit by %.6g", sweeps, change)
    return change <= criteria.tolerance


class _WideFactor:
    """A factor stored as one row per level, holding its cross-products with the narrow terms.

    Its coefficients can be derived from the narrow coefficients of the last update, so only those
    are stored. `explained` is the factor's contribution to each narrow term's gradient.
    """

    def __init__(self, entries: DataFrame, block: int, narrow_labels: pd.Index):
        left, right = F.col("left"), F.col("right")
        is_left = left.startswith(f"{block}:")
        oriented = entries.select(
            F.when(is_left, left).otherwise(right).alias("label"),
            F.when(is_left, right).otherwise(left).alias("other"),
            "value",
        )
        spark = entries.sparkSession
        terms = create_local_df(
            spark, enumerate(narrow_labels), "term int, other string"
        )
        # Each collected list is bounded by the number of narrow terms, not the level's row count.
        links = F.collect_list(F.when(F.isnotnull("term"), F.struct("term", "value")))
        sum_squares = F.sum(F.when(F.isnull("term"), F.col("value")))
        indexed = join_lookup(oriented, terms, ["other"])
        self._levels = checkpoint(
            sort_aggregate(indexed, ["label"], links=links, square=sum_squares)
        )
        self._fitted_to = np.zeros(len(narrow_labels))
        self.explained = np.zeros(len(narrow_labels))

    def update(self, narrow_coefs: np.ndarray) -> float:
        """Refit all level coefficients given `narrow_coefs` and return the total absolute change."""
        previous_coefs = self._fitted_to

        def refit(levels: pa.RecordBatch) -> np.ndarray:
            coefs = _solve_level_coefs(levels, narrow_coefs)
            row_indices, term_indices, values = _links(levels)
            explained = np.bincount(
                term_indices, values * coefs[row_indices], len(narrow_coefs)
            )
            return np.append(
                explained,
                np.abs(coefs - _solve_level_coefs(levels, previous_coefs)).sum(),
            )

        sums = sum_arrays(self._levels.drop("label"), refit, (len(narrow_coefs) + 1,))
        self._fitted_to, self.explained = narrow_coefs.copy(), sums[:-1]
        return float(sums[-1])

    def coefs(self) -> DataFrame:
        """Return each level's `label` and `coef`."""
        narrow_coefs = self._fitted_to

        def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for levels in batches:
                coefs = _solve_level_coefs(levels, narrow_coefs)
                yield pa.record_batch({"label": levels["label"], "coef": coefs})

        return self._levels.mapInArrow(fit_batches, LABELLED_COEFS_SCHEMA)


def _links(levels: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten `links` into COO arrays: batch row indices, narrow term indices and values."""
    row_indices = np.repeat(
        np.arange(levels.num_rows), np.asarray(levels["links"].value_lengths())
    )
    term_indices, values = (
        np.asarray(field) for field in levels["links"].flatten().flatten()
    )
    return row_indices, term_indices, values


def _solve_level_coefs(levels: pa.RecordBatch, narrow_coefs: np.ndarray) -> np.ndarray:
    row_indices, term_indices, values = _links(levels)
    gradients = np.bincount(
        row_indices, values * narrow_coefs[term_indices], levels.num_rows
    )
    return -gradients / np.asarray(levels["square"])
