"""Per-key counts and sums, with row count reconciliation.

All aggregations use map-side partial aggregation, so a hot key shuffles only one row per
task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.runtime import checkpoint, observe


class CountMismatchError(RuntimeError):
    """Raised when per-key counts do not reconcile with the total row count."""


class ValidatedCounts(NamedTuple):
    """Checkpointed per-key counts whose sum plus `n_skipped` equals `n_rows`."""

    counts: DataFrame
    n_rows: int
    n_skipped: int


def count_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count `n` for each key."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n"))


def validated_count_by_key(
    rows: DataFrame, keys: Sequence[str], skip: Column
) -> ValidatedCounts:
    """Count rows per key, excluding those where `skip` is true, and validate the total.

    Total and skipped row counts are observed during the scan. Task retries can inflate these
    metrics, so a mismatch is confirmed with a separate count before raising.
    """
    metric_exprs = {"n_rows": F.count("*"), "n_skipped": F.count_if(skip)}
    observed_df, metrics = observe(rows, **metric_exprs)
    counts_df = checkpoint(
        count_by_key(observed_df.filter(~skip.eqNullSafe(True)), keys)
    )
    total = counts_df.agg(F.sum("n")).first()[0] or 0
    if total and total + metrics["n_skipped"] == metrics["n_rows"]:
        return ValidatedCounts(counts_df, metrics["n_rows"], metrics["n_skipped"])
    n_rows, n_skipped = rows.agg(*metric_exprs.values()).first()
    if total + n_skipped != n_rows:
        raise CountMismatchError(
            f"{total:,} counted and {n_skipped:,} skipped rows do not add up to {n_rows:,}"
        )
    return ValidatedCounts(counts_df, n_rows, n_skipped)


def lookup_count(counts_df: DataFrame, key: str, value: object) -> int:
    """Return one key's count from the output of `count_by_key`, or 0 if the key is absent."""
    row = counts_df.filter(F.col(key).eqNullSafe(value)).first()
    return row.n if row else 0


def reconcile_counts(
    rows: DataFrame, key: str, value: object, condition: Column
) -> DataFrame:
    """Return a single row comparing per-key counts with counts from an independent scan.

    The per-key counts provide `n_keys`, their sum `grouped_total`, and `n_value`, the count for
    `value`. The scan provides `n_rows` and `n_alike`, the number of rows matching `condition`.
    """
    grouped_df = count_by_key(rows, [key]).select(
        F.lit(1).alias("n_keys"),
        F.col("n").alias("grouped_total"),
        F.when(F.col(key).eqNullSafe(value), F.col("n")).alias("n_value"),
    )
    scan_df = rows.select(
        F.lit(1).alias("n_rows"), condition.cast("int").alias("n_alike")
    )
    union_df = grouped_df.unionByName(scan_df, allowMissingColumns=True)
    totals_df = union_df.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in union_df.columns]
    )
    return totals_df.withColumn("reconciled", F.col("grouped_total") == F.col("n_rows"))


def sum_by_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the sum `total_<column>`, row count `n` and non-null count `n_observed` per key."""
    return rows.groupBy(*keys).agg(
        F.sum(column).alias(f"total_{column}"),
        F.count("*").alias("n"),
        F.count(column).alias("n_observed"),
    )


def count_nulls(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null counts and null fractions, with one row per key and non-key column."""
    columns = [name for name in rows.columns if name not in keys]
    counts_df = rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), *[F.count(name).alias(name) for name in columns]
    )
    n_null = F.col("n_rows") - F.col("_present")
    return (
        counts_df.unpivot([*keys, "n_rows"], columns, "column_name", "_present")
        .withColumns({"n_null": n_null, "null_share": n_null / F.col("n_rows")})
        .select(*keys, "column_name", "n_rows", "n_null", "null_share")
    )
