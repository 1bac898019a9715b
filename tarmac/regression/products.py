"""Cross-products: the sums of z_i * z_j over all rows, where z is the terms followed by the response.

They contain X'X, X'y and y'y, the sufficient statistics for least squares, and are additive across
sets of rows.

Spark computes them per *cell*, a combination of factor levels. Indicators are constant within a
cell, so only the products of the *measures* are summed: the intercept, the numeric columns and the
response. Each row therefore costs a few additions regardless of the number of levels.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.arrays import MAX_ARRAY_SIZE, sum_arrays
from tarmac.regression.design import Design
from tarmac.runtime import ResultTooLargeError, checkpoint, collect_bounded

# A dense matrix for this many terms takes 128 MB.
MAX_DENSE_TERMS = 4096

# Maximum number of cells collected to the driver. Above this, the executors build the matrix.
MAX_COLLECTED_CELLS = 100_000


@dataclass(frozen=True)
class CrossProducts:
    """The symmetric matrix of cross-products, or a stack of such matrices.

    `sums` is in raw units, so integer sums are exact up to 2^53 and do not depend on the order in
    which rows were added.
    """

    names: list[str]
    sums: np.ndarray
    units: np.ndarray

    @property
    def n(self) -> int:
        return int(self.sums[0, 0])

    @property
    def matrix(self) -> np.ndarray:
        """The cross-products scaled from raw units to model units."""
        units = np.append(self.units, 1.0)
        return self.sums / np.outer(units, units)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return `matrix` as a DataFrame of `i`, `j` and `value`, including zeros."""
        i, j = np.indices(self.sums.shape, dtype=np.int32).reshape(2, -1)
        return spark.createDataFrame(
            pa.table({"i": i, "j": j, "value": self.matrix.ravel()})
        )


class Summands(NamedTuple):
    """A row's contributions: `weight` * x x' to X'X, `border` * x to X'y and `corner` to y'y."""

    weight: Column
    border: Column
    corner: Column


def build_pattern_summands(design: Design) -> Summands:
    """Build the frequency-weighted summands for a row of `Design.patterns`."""
    frequency = F.col("copies").cast("double")
    response = F.col(design.response)
    return Summands(frequency, frequency * response, frequency * response * response)


def compute_design_products(
    df: DataFrame, design: Design, summands: Summands | None = None
) -> CrossProducts:
    """Compute the cross-products of all complete rows in one scan."""
    return products_from_cells(
        aggregate_cell_sums(df, design, summands=summands), design
    )


def infer_levels_and_compute_products(
    df: DataFrame, design: Design
) -> tuple[Design, CrossProducts]:
    """Infer each factor's levels, in ascending order, and compute cross-products in the same scan."""
    if not design.factors:
        return design, compute_design_products(df, design)
    cells = checkpoint(aggregate_cell_sums(df, design))
    columns = design.factor_columns
    level_counts = cells.groupingSets([[name] for name in columns], *columns).count()
    observed_levels = collect_bounded(
        level_counts, MAX_DENSE_TERMS, f"levels of {', '.join(columns)}"
    )
    factors = tuple(
        replace(
            factor,
            levels=tuple(
                sorted(observed_levels[factor.column].drop_null().to_pylist())
            ),
        )
        for factor in design.factors
    )
    design = replace(design, factors=factors)
    return design, products_from_cells(cells, design)


def aggregate_cell_sums(
    df: DataFrame,
    design: Design,
    keys: Sequence[str] = (),
    summands: Summands | None = None,
) -> DataFrame:
    """Sum the measure products per key and cell. As a plain aggregation, it also supports streaming."""
    weighted_df, aggregates = build_measure_aggregates(
        design.complete(df), design, summands
    )
    return weighted_df.groupBy(*dict.fromkeys([*keys, *design.factor_columns])).agg(
        *aggregates
    )


def build_measure_aggregates(
    df: DataFrame, design: Design, summands: Summands | None = None
) -> tuple[DataFrame, list[Column]]:
    """Return `df` with summand columns added, and aggregates summing each pairwise measure product.

    The intercept is measure 0, the numeric columns follow, and the response is last.
    """
    if summands is None:
        response = F.col(design.response).cast("double")
        summands = Summands(F.lit(1.0), response, response * response)
    measure_exprs = ["1", *(f"`{numeric.column}`" for numeric in design.numeric)]
    response_measure = len(measure_exprs)

    def build_summand_sql(a: int, b: int) -> str:
        if b < response_measure:
            return f"_weight * {measure_exprs[a]} * {measure_exprs[b]}"
        return f"_border * {measure_exprs[a]}" if a < response_measure else "_corner"

    pairs = combinations_with_replacement(range(response_measure + 1), 2)
    aggregates = [
        F.expr(f"sum({build_summand_sql(a, b)}) AS {get_sum_column_name(a, b)}")
        for a, b in pairs
    ]
    return (
        df.withColumns({f"_{name}": c for name, c in summands._asdict().items()}),
        aggregates,
    )


def get_sum_column_name(a: int, b: int) -> str:
    """Return the name of the column holding the summed product of two measures."""
    return f"sum_{min(a, b)}_{max(a, b)}"


def products_from_cells(cells: DataFrame, design: Design) -> CrossProducts:
    """Build the overall cross-products from the output of `aggregate_cell_sums` without keys."""
    if count_possible_cells(design) > MAX_COLLECTED_CELLS:
        return products_from_cells_distributed(cells, design)
    return CrossProducts(
        design.names, accumulate_cell_products(cells.toArrow(), design)[0], design.units
    )


def products_from_cells_distributed(cells: DataFrame, design: Design) -> CrossProducts:
    """Like `products_from_cells`, but aggregate on the executors to support any number of cells."""
    size = len(design.terms) + 1
    sums = sum_arrays(
        cells, lambda batch: accumulate_cell_products(batch, design), (size, size)
    )
    return CrossProducts(design.names, sums, design.units)


def compute_products_by_key(
    cells: DataFrame, design: Design, key: str
) -> tuple[list, CrossProducts]:
    """Return the sorted distinct values of `key`, such as years, and a stack of their matrices.

    Supports any number of cells. Above `MAX_COLLECTED_CELLS`, they are aggregated on the executors.
    """
    try:
        table = collect_bounded(cells, MAX_COLLECTED_CELLS, f"cells by {key}")
        key_values = table[key].unique().sort()
    except ResultTooLargeError:
        table, max_keys = None, MAX_ARRAY_SIZE // (len(design.terms) + 1) ** 2
        key_values = (
            collect_bounded(cells.select(key).distinct(), max_keys, f"{key}s")[key]
            .unique()
            .sort()
        )

    def accumulate_by_key(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        return accumulate_cell_products(
            batch,
            design,
            np.asarray(pc.index_in(batch[key], key_values)),
            len(key_values),
        )

    shape = (len(key_values), len(design.terms) + 1, len(design.terms) + 1)
    sums = (
        sum_arrays(cells, accumulate_by_key, shape)
        if table is None
        else accumulate_by_key(table)
    )
    return key_values.to_pylist(), CrossProducts(design.names, sums, design.units)


def count_possible_cells(design: Design) -> int:
    """Return the number of possible combinations of factor levels."""
    return math.prod(len(factor.levels) for factor in design.factors)


def accumulate_cell_products(
    cells: pa.Table | pa.RecordBatch,
    design: Design,
    group_indices: np.ndarray | int = 0,
    n_groups: int = 1,
) -> np.ndarray:
    """Sum cells into a stack of `n_groups` cross-product matrices, as assigned by `group_indices`."""
    size = len(design.terms) + 1
    if size > MAX_DENSE_TERMS + 1:
        raise ResultTooLargeError(
            f"a model of {size - 1:,} terms is too wide for a dense matrix"
        )
    # (index, measure) for each non-zero term in a cell. Active indicators equal the intercept, so
    # they use measure 0. Baseline levels map to a padding row and column that are dropped on return.
    response_measure = len(design.numeric) + 1
    active_terms = [
        *((measure, measure) for measure in range(response_measure)),
        (size - 1, response_measure),
    ]
    for factor, offset in zip(design.factors, design.factor_offsets()):
        positions = factor.positions_of(cells[factor.column])
        active_terms.append((np.where(positions > 0, positions + offset, size), 0))

    sums = np.zeros((n_groups, size + 1, size + 1))
    group_indices = np.broadcast_to(group_indices, cells.num_rows)
    for (i, a), (j, b) in product(active_terms, repeat=2):
        np.add.at(
            sums, (group_indices, i, j), np.asarray(cells[get_sum_column_name(a, b)])
        )
    return sums[:, :size, :size]
