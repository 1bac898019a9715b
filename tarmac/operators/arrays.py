"""Element-wise sums of per-batch NumPy arrays, such as cross-product matrices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.runtime import ResultTooLargeError

# Maximum number of elements (256 MB as doubles).
MAX_ARRAY_SIZE = 2**25


def sum_arrays(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `batch_func(batch)` over all batches of `df`. Each result must have the given shape.

    Each task keeps one partial sum. Spark aggregates these element-wise, so the driver collects
    a single array regardless of the number of tasks.
    """
    size = int(np.prod(shape))
    totals = (
        sum_arrays_per_partition(df, batch_func, size)
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros(size)
    sums[np.asarray(totals.column(0))] = np.asarray(totals.column(1))
    return sums.reshape(shape)


def sum_arrays_per_partition(
    df: DataFrame, batch_func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> DataFrame:
    """Sum `batch_func` per partition, returning non-zeros as `slot` (flat index) and `value`."""
    if size > MAX_ARRAY_SIZE:
        raise ResultTooLargeError(
            f"an array of {size:,} numbers is too large for one machine"
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            sums += batch_func(batch).ravel()
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": nonzero_indices, "value": sums[nonzero_indices]})

    return df.mapInArrow(sum_partition, "slot long, value double")
