"""Streak detection over each key's ordered rows, designed for heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import join_lookup
from tarmac.runtime import checkpoint


def with_streaks(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    order_cols: Sequence[str],
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `previous`, the preceding row with the same key as a struct, and the `streak` length.

    The streak counts the consecutive rows, ending at this one, for which `predicate(previous, row)`
    is true. Each key's rows are ordered by `period_col`, such as the year, then by `order_cols`.

    To limit skew, rows are sorted within each key and period. Only per-period summaries are
    windowed over the whole key, to carry the last row and any open streak into the next period.
    """
    partition_cols = [*keys, period_col]
    row = F.col("_row")
    previous = F.col("previous")
    row_num = F.col("_place")
    period_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    is_break = (row_num > 1) & ~predicate(previous, row).eqNullSafe(True)
    ordered_df = checkpoint(
        df.select(
            *dict.fromkeys([*partition_cols, *order_cols]), F.struct("*").alias("_row")
        )
        .withColumns(
            {
                "previous": F.lag(row).over(period_window),
                "_place": F.row_number().over(period_window),
            }
        )
        .withColumn("_is_last", F.lead(row_num).over(period_window).isNull())
        .withColumn("_break", F.max(F.when(is_break, row_num)).over(period_window))
    )

    # At most two boundary rows per period, so one shuffle by key serves the aggregation and window.
    boundaries = ordered_df.filter((row_num == 1) | F.col("_is_last"))
    boundaries = (boundaries.repartition(*keys) if keys else boundaries).groupBy(
        *partition_cols
    )
    key_window = Window.partitionBy(*keys).orderBy(period_col)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_before")
    prev_period_row = F.col("_handed_on")
    boundary_break = F.when(
        ~predicate(prev_period_row, F.col("first")).eqNullSafe(True), offset + 1
    )
    last_break = F.coalesce(offset + F.col("_break"), boundary_break)
    carryover_df = (
        boundaries.agg(
            F.min_by(row, row_num).alias("first"),
            F.max_by(row, row_num).alias("last"),
            F.max(row_num).alias("size"),
            F.max("_break").alias("_break"),
        )
        .withColumn("_handed_on", F.lag("last").over(key_window))
        .withColumn("_before", F.sum("size").over(key_window) - F.col("size"))
        .withColumn(
            "_since",
            F.coalesce(boundary_break, F.max(last_break).over(preceding_window))
            - offset,
        )
        .select(*partition_cols, prev_period_row, "_since")
    )
    return join_lookup(ordered_df, carryover_df, partition_cols, "inner").select(
        "_row.*",
        F.coalesce(previous, prev_period_row).alias("previous"),
        (row_num - F.coalesce("_break", "_since")).alias("streak"),
    )
