"""Least squares by cyclic coordinate descent.

A sweep sets each coefficient in turn to the value that minimises the squared error, given the
latest values of the others. Each update needs only the cross-products (the covariance updates of
Friedman, Hastie and Tibshirani, 2010), so one scan is enough for any number of sweeps.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tarmac.regression.least_squares import NonUniqueSolutionError
from tarmac.regression.products import MAX_DENSE_TERMS, CrossProducts
from tarmac.regression.vectors import (
    VectorDesign,
    sum_block_products,
    compute_vector_products,
)
from tarmac.runtime import create_local_df
from tarmac.sources.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop when a sweep's absolute changes sum to at most `tolerance`, or after `max_sweeps`."""

    tolerance: float = 0.001
    max_sweeps: int = 11

    def __post_init__(self):
        if self.max_sweeps < 1:
            raise ValueError("max_sweeps must be at least 1")


@dataclass(frozen=True)
class SweepState:
    """The solver state after a sweep. Sweep 0 is the initial state."""

    number: int
    coefs: list[float]
    change: float | None = None
    converged: bool = False

    def to_frame(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return each term's coefficient, along with the sweep count and convergence flag."""
        rows = [
            (name, coef, self.number, self.converged)
            for name, coef in zip(names, self.coefs)
        ]
        return create_local_df(
            spark, rows, "term string, coef double, sweeps int, converged boolean"
        )


def compute_coordinate_updates(
    products: CrossProducts, coefs: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerator and denominator of each term's update, holding the others at `coefs`."""
    gram = products.matrix[:-1, :-1]
    moments = products.matrix[:-1, -1]
    diagonal = np.diag(gram)
    return moments - (gram - np.diag(diagonal)) @ coefs, diagonal


def run_coordinate_descent(
    products: CrossProducts,
    criteria: StoppingCriteria = StoppingCriteria(),
    initial_state: SweepState | None = None,
) -> Iterator[SweepState]:
    """Yield sweeps from `initial_state` (all zeros by default) until `criteria` are met."""
    matrix = products.matrix
    initial_state = initial_state or SweepState(0, [0.0] * len(products.names))
    return _iterate_sweeps(
        lambda coefs: _update_coordinates(matrix, coefs, products.names),
        initial_state,
        criteria,
    )


def run_block_descent(
    df: DataFrame,
    design: VectorDesign,
    criteria: StoppingCriteria = StoppingCriteria(),
    block_size: int = MAX_DENSE_TERMS,
) -> list[SweepState]:
    """Run coordinate descent on vectors of any length and return the state after each sweep.

    Models with up to `block_size` terms need a single scan. For larger models, the vectors are
    cached and coefficients are updated block by block, with one scan per block per sweep. The
    coefficients are the same, but only one block's cross-products are held in memory at a time.
    """
    names = design.names
    if len(names) <= block_size:
        return list(
            run_coordinate_descent(compute_vector_products(df, design), criteria)
        )
    vectors_df = design.candidates(df).persist()

    def update_blocks(coefs: np.ndarray) -> None:
        for start in range(0, len(names), block_size):
            block = slice(start, min(start + block_size, len(names)))
            matrix = _compute_block_products(vectors_df, design, coefs, block)
            _update_coordinates(matrix, coefs[block], names[block])

    try:
        return list(
            _iterate_sweeps(update_blocks, SweepState(0, [0.0] * len(names)), criteria)
        )
    finally:
        vectors_df.unpersist()


def run_checkpointed_descent(
    folder: Folder,
    compute_products: Callable[[], CrossProducts],
    initial_coefs: Sequence[float],
    criteria: StoppingCriteria,
    save_every: int = 10,
) -> SweepState:
    """Run from `initial_coefs` or the latest checkpoint in `folder`, and return the final state.

    The cross-products are also checkpointed, so a restart needs no scan and makes the same updates.
    """
    if "products.json" not in folder.names():
        fields = {**asdict(compute_products()), "start": list(initial_coefs)}
        folder.write_note(
            "products.json", json.dumps(fields, default=np.ndarray.tolist)
        )
    stored = json.loads(folder.read_note("products.json"))
    if stored["start"] != list(initial_coefs):
        raise ValueError(f"{folder.path} holds a descent from other coefficients")
    products = CrossProducts(
        stored["names"], np.array(stored["sums"]), np.array(stored["units"])
    )

    checkpoints = [name for name in folder.names() if name.startswith("sweep-")]
    latest_state = (
        SweepState(**json.loads(folder.read_note(checkpoints[-1])))
        if checkpoints
        else SweepState(0, list(initial_coefs))
    )
    for state in run_coordinate_descent(products, criteria, latest_state):
        latest_state = state
        if state.number % save_every == 0 or _should_stop(state, criteria):
            folder.write_note(
                f"sweep-{state.number:08d}.json", json.dumps(asdict(state))
            )
    return latest_state


def _should_stop(state: SweepState, criteria: StoppingCriteria) -> bool:
    return state.converged or state.number >= criteria.max_sweeps


def _iterate_sweeps(
    update: Callable[[np.ndarray], None], state: SweepState, criteria: StoppingCriteria
) -> Iterator[SweepState]:
    while not _should_stop(state, criteria):
        coefs = np.array(state.coefs, dtype=float)
        update(coefs)
        change = float(np.abs(coefs - state.coefs).sum())
        state = SweepState(
            state.number + 1, coefs.tolist(), change, change <= criteria.tolerance
        )
        log.info(
            "sweep %d changed the fit by %.6g to %s", state.number, change, state.coefs
        )
        yield state


def _update_coordinates(
    matrix: np.ndarray, coefs: np.ndarray, names: Sequence[str]
) -> None:
    for index, row in enumerate(matrix[:-1]):
        if row[index] == 0:
            raise NonUniqueSolutionError(
                f"the term {names[index]} is zero in every row"
            )
        coefs[index] += (row[-1] - row[:-1] @ coefs) / row[index]


def _compute_block_products(
    vectors_df: DataFrame, design: VectorDesign, coefs: np.ndarray, block: slice
) -> np.ndarray:
    """Compute cross-products of a block's terms and the partial residual from all other terms."""
    residual_weights = np.append(-coefs, 1.0)
    residual_weights[block] = 0.0

    def select_block_with_residual(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows[:, block], rows @ residual_weights])

    return sum_block_products(
        vectors_df, design, select_block_with_residual, block.stop - block.start + 1
    )
