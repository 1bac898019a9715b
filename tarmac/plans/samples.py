"""Random sampling of the raw lines, reproducible across runs and clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import LATE_THRESHOLD_MINUTES, get_column_positions
from tarmac.operators.cleaning import select_fields
from tarmac.operators.sampling import (
    estimate_proportion,
    sample_per_group,
    sample_rows,
    with_uniform_draws,
)
from tarmac.plans.inputs import parse_line_fields, load_numbered_lines


def seeded_draws(
    spark: SparkSession,
    source: str,
    seed: int = 0,
    keys: Sequence[str] = ("line_id",),
    n_draws: int = 2,
) -> DataFrame:
    """Generate uniform random numbers for each line that depend only on the seed and its keys."""
    return with_uniform_draws(
        load_numbered_lines(spark, source).select(*keys), keys, seed, n_draws
    )


def sampled_share_estimate(
    spark: SparkSession,
    source: str,
    chance: float = 0.1,
    seed: int = 0,
    test: str = f"arr_delay >= {LATE_THRESHOLD_MINUTES}",
    scale: float = 100.0,
) -> DataFrame:
    """Estimate the percentage of late arrivals from a random sample.

    `test` is a SQL predicate on `arr_delay`. Lines are sampled before parsing, and those without
    an arrival delay are excluded.
    """
    sampled_lines = sample_rows(
        load_numbered_lines(spark, source), ["line_id"], chance, seed
    )
    arrivals = select_fields(
        sampled_lines, get_column_positions("arr_delay"), integers=["arr_delay"]
    ).dropna()
    return estimate_proportion(arrivals, F.expr(test), scale)


def sample_per_origin(
    spark: SparkSession, source: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to `size` lines per origin, so small airports are covered."""
    lines = parse_line_fields(
        load_numbered_lines(spark, source), text=["origin"], keep=["line_id", "line"]
    )
    flights = lines.filter(F.isnotnull("origin")).select("line_id", "origin", "line")
    return sample_per_group(flights, ["origin"], ["line_id"], size, seed)
