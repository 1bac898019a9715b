"""Mixing sources to target weights by Poisson replication, with built-in functions alone."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import named_struct
from tarmac.functions.numbers import uniform
from tarmac.llm.columns import get_shuffle_partitions, text_or_empty
from tarmac.operators.joins import join_lookup
from tarmac.runtime import checkpoint, create_local_df

_COPIES_PER_BATCH = 32


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Per `source`: its `size`, its `target_share` of the mix, and the `rate` that gets it there.

    A document's size is its UTF-8 bytes plus one; a null text has none. The mix is `epochs` times
    as large as the corpus. `weights` need not sum to 1; sources that it leaves out get none, and
    those that the corpus lacks are ignored. Without it, a source weighs its size to the power
    1 / `temperature`, which lifts small sources. Null is a source like any other.
    """
    numbers = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(0 <= number < math.inf for number in numbers):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    size = F.sum(F.octet_length(text_or_empty(text_column)).cast("long") + 1).alias(
        "size"
    )
    sources = docs.groupBy(F.col(source_column).cast("string").alias("source")).agg(
        size
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        given = [(source, float(weight)) for source, weight in weights.items()]
        given = create_local_df(
            docs.sparkSession, given, "source string, weight double"
        )
        sources = join_lookup(sources, given, ["source"])
    sources = checkpoint(sources)
    corpus_size, all_weights = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.coalesce(F.col("weight") / (all_weights or 1.0), F.lit(0.0))
    rate = share * float(epochs * (corpus_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    details: bool = True,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Repeat each document a Poisson number of times, and put all copies in one random order.

    The mean is the `rate` of the document's `source` in `rates`; other sources are left out. The
    result has the columns of `docs`. With `details` it also has, in place of any of those names,
    `rate`, `copy` (from 0) and the `shuffle_key` by which it is sorted across partitions.

    Counts and order depend only on the seed and each row's id and text, null or not. So a lost task
    is redone alike, and repeated rows each get the same count. Texts pass through whole. An empty
    table gives an empty mix.

    No document is grouped by source, so a dominant source spreads as evenly as the rest.
    """
    added = ("rate", "copy", "shuffle_key") if details else ()
    kept = [name for name in docs.columns if name.lower() not in added]
    rows = docs.select(
        F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in kept]).alias(
            "row"
        ),
        F.col(source_column).cast("string").alias("source"),
        F.xxhash64(id_column, text_column).alias("identity"),
    )
    rates = rates.select("source", "rate").filter(F.col("rate") > 0)
    count = poisson_quantile(F.col("rate"), uniform(["identity"], seed))
    counted = join_lookup(rows, rates, ["source"], "inner").withColumn("count", count)

    partitions = get_shuffle_partitions(docs.sparkSession)
    first, last = F.col("first"), F.col("count") - 1
    firsts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(_COPIES_PER_BATCH)))
    batches = counted.withColumn("first", F.explode(firsts))
    if not rates.filter(F.col("rate") > _COPIES_PER_BATCH).isEmpty():
        # The few tasks that read a tiny source would otherwise make all its copies.
        batches = batches.repartition(partitions, "identity", "first")
    numbers = F.sequence(first, F.least(first + _COPIES_PER_BATCH - 1, last))
    return (
        batches.withColumn("copy", F.explode(numbers))
        .select(
            "row",
            "rate",
            "copy",
            uniform(["identity", "copy"], seed, 1).alias("shuffle_key"),
        )
        # The keys are uniform, so equal ranges of them need no sampling pass.
        .repartitionById(partitions, (F.col("shuffle_key") * partitions).cast("int"))
        .sortWithinPartitions("shuffle_key")
        .select("row.*", *added)
    )


def poisson_quantile(mean: Column, chance: Column) -> Column:
    """The least count whose cumulative Poisson probability exceeds `chance`.

    Only counts within nine standard deviations matter at double precision. Their probabilities are
    built up relative to the lowest of them, since exp(-mean) underflows for a large mean.
    """
    reach = 9 * F.sqrt(mean) + 10
    lowest = F.greatest(F.floor(mean - reach), F.lit(0))
    counts = F.sequence(lowest + 1, F.ceil(mean + reach))

    def add(so_far: Column, count: Column) -> Column:
        return named_struct(
            term=so_far.term * mean / count, total=so_far.total + so_far.term
        )

    def spend(so_far: Column, count: Column) -> Column:
        reached = F.when(so_far.left >= so_far.term, count).otherwise(so_far.reached)
        term = so_far.term * mean / count
        left = so_far.left - so_far.term
        return named_struct(term=term, left=left, reached=reached)

    total = F.aggregate(
        counts, named_struct(term=F.lit(1.0), total=F.lit(0.0)), add
    ).total
    start = named_struct(term=F.lit(1.0), left=chance * total, reached=lowest)
    return F.aggregate(counts, start, spend).reached
