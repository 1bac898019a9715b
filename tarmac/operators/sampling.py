"""Reproducible random sampling. A row's random values depend only on the seed and its ID columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import uniform
from tarmac.operators.groups import top_n_per_group


def with_uniform_draws(
    df: DataFrame, id_cols: Sequence[str], seed: int, n_draws: int
) -> DataFrame:
    """Add independent uniform random values in [0, 1) as columns `u1`, `u2` and so on."""
    return df.withColumns(
        {f"u{draw + 1}": uniform(id_cols, seed, draw) for draw in range(n_draws)}
    )


def sample_rows(
    df: DataFrame, id_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Keep each row with probability `fraction`. Smaller fractions give subsets of larger ones."""
    if not 0 <= fraction <= 1:
        raise ValueError("the chance lies between 0 and 1")
    return df.filter(uniform(id_cols, seed) < fraction)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per key without replacement. Smaller groups are returned in full."""
    return top_n_per_group(df, keys, [uniform(id_cols, seed), *id_cols], size).drop(
        "place"
    )


def estimate_proportion(
    sample_df: DataFrame, condition: Column, scale: float = 1.0
) -> DataFrame:
    """Return one row: sample size `n_drawn`, match count `n_hits` and the scaled match rate."""
    counts = sample_df.agg(
        F.count("*").alias("n_drawn"), F.count_if(condition).alias("n_hits")
    )
    return counts.withColumn(
        "estimate", F.try_divide(F.col("n_hits") * float(scale), "n_drawn")
    )
