"""Incremental fits and cross-validation from one cross-product matrix per period, such as a year."""

import logging
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.regression.design import Design
from tarmac.regression.least_squares import nan_to_none, solve_batched
from tarmac.regression.products import (
    CrossProducts,
    aggregate_cell_sums,
    build_pattern_summands,
    compute_products_by_key,
)
from tarmac.regression.scoring import frequency_weighted_mean, score
from tarmac.runtime import checkpoint, create_local_df
from tarmac.sources.folders import Folder, VersionedFolder

log = logging.getLogger(__name__)


class ModelHistory:
    """A model updated incrementally as periods are added, without rescanning earlier periods.

    Each period's cross-products are stored in place of its rows. `period_col` names an int column.
    """

    def __init__(self, spark: SparkSession, path: str, design: Design, period_col: str):
        self._spark = spark
        self._design = design
        self._period = period_col
        self._additions = VersionedFolder(Folder(spark, path))

    def add(self, df: DataFrame) -> None:
        """Append the new periods in `df`. Each period must be complete.

        Periods that are already stored are skipped, with a warning if the row count differs from
        the stored count.
        """
        period = F.col(self._period)
        is_initial_load = not self._additions.numbers()
        stored_periods = [] if is_initial_load else self._report_repeats(df)
        new_df = df.filter(period.isNotNull() & ~period.isin(stored_periods))
        if is_initial_load or not new_df.isEmpty():
            with self._additions.publishing() as staging_path:
                aggregate_cell_sums(new_df, self._design, [self._period]).write.parquet(
                    staging_path
                )

    def fits(self) -> DataFrame:
        """Return the cumulative fit through each period by `term`, with null `coef` if not unique."""
        periods, products = self._stored()
        cumulative = replace(products, sums=np.cumsum(products.sums, axis=0))
        rows = [
            (period, name, coef, int(sums[0, 0]))
            for period, sums, coefs in zip(
                periods, cumulative.sums, solve_batched(cumulative)
            )
            for name, coef in zip(products.names, nan_to_none(coefs))
        ]
        schema = f"`through_{self._period}` int, term string, coef double, n long"
        return create_local_df(self._spark, rows, schema)

    def _report_repeats(self, df: DataFrame) -> list:
        """Log the periods in `df` that are already stored, and return all stored periods."""
        periods, products = self._stored()
        stored_counts = dict(zip(periods, products.sums[:, 0, 0]))
        overlap_df = self._design.complete(df).filter(F.col(self._period).isin(periods))
        for period, count in sorted(overlap_df.groupBy(self._period).count().collect()):
            level = logging.INFO if count == stored_counts[period] else logging.WARNING
            message = "skipped %d rows of the %s %d, which is stored with %d"
            log.log(level, message, count, self._period, period, stored_counts[period])
        return periods

    def _stored(self) -> tuple[list, CrossProducts]:
        paths = self._additions.paths()
        if not paths:
            raise FileNotFoundError(
                f"{self._additions.folder.path} holds no model history"
            )
        return compute_products_by_key(
            self._spark.read.parquet(*paths), self._design, self._period
        )


def cross_validate(df: DataFrame, design: Design, fold_col: str) -> DataFrame:
    """Return error metrics for each fold's `n_test` held-out rows, training on all other folds.

    `rmse_mean_only` is the baseline error of predicting the training mean. Metrics are null where
    the training fit is not unique, and rows with a null `fold_col` are excluded. The table is
    scanned once to get its distinct rows.
    """
    df = checkpoint(design.patterns(df.filter(F.col(fold_col).isNotNull()), [fold_col]))
    cells = aggregate_cell_sums(df, design, [fold_col], build_pattern_summands(design))
    folds, products = compute_products_by_key(cells, design, fold_col)
    # Add prefix and suffix sums rather than subtracting from the total, so zeros stay exact.
    train_sums = np.zeros_like(products.sums)
    train_sums[1:] += np.cumsum(products.sums, axis=0)[:-1]
    train_sums[:-1] += np.cumsum(products.sums[::-1], axis=0)[::-1][1:]
    fits = [
        (fold, coefs.tolist(), sums[0, -1] / sums[0, 0])
        for fold, sums, coefs in zip(
            folds, train_sums, solve_batched(replace(products, sums=train_sums))
        )
        if not np.isnan(coefs).any()
    ]
    fold_type = df.schema[fold_col].dataType.simpleString()
    schema = f"`{fold_col}` {fold_type}, _coefs array<double>, _mean double"
    # Safe to broadcast: there is one row per fold, and `compute_products_by_key` bounds the count.
    joined_df = df.join(
        F.broadcast(create_local_df(df.sparkSession, fits, schema)), fold_col, "left"
    )
    residual = F.col("residual")
    deviation = F.col(design.response) - F.col("_mean")
    return (
        score(joined_df, design, F.col("_coefs"))
        .groupBy(fold_col)
        .agg(
            F.sum("copies").alias("n_test"),
            F.sqrt(frequency_weighted_mean(residual * residual)).alias("rmse"),
            frequency_weighted_mean(F.abs(residual)).alias("mae"),
            F.sqrt(frequency_weighted_mean(deviation * deviation)).alias(
                "rmse_mean_only"
            ),
        )
    )
