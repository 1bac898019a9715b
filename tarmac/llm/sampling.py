"""Size-bounded sampling for model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import uniform
from tarmac.runtime import collect_bounded

MAX_STRATA = 4096


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    keys: Sequence[str],
    seed: int,
    stratum: str | None = None,
) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by hashing `keys`.

    If `stratum` is set (a column with no nulls), the sample is split about equally across its
    values so that rare labels are retained. Rows are filtered map-side, so only about `max_rows`
    of them are shuffled.
    """
    label = F.col(stratum) if stratum else F.lit("all")
    counts_df = df.groupBy(label.alias("label")).count()
    counts = collect_bounded(counts_df, MAX_STRATA, "labels").to_pylist()
    if not counts:
        return df
    stratum_sizes = F.create_map(
        *[F.lit(row[field]) for row in counts for field in ("label", "count")]
    )
    approx_rank = uniform(keys, seed) * stratum_sizes[label]
    sampled_df = df.filter(approx_rank <= max_rows / len(counts))
    return sampled_df.orderBy(approx_rank, *df.columns).limit(max_rows)
