"""Resolve near-duplicate candidate pairs that were not compared within a single block.

A bucket is *open* if its nodes span multiple blocks and labels. Its *outliers* (the `stray` column)
are the nodes whose label differs from that of its most central node. Only a pair with an outlier
can add a link, so the many nodes of a dense cluster are never compared with each other again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import slice_by_bytes
from tarmac.llm.darts import build_weighted_shingles
from tarmac.llm.similarity import Similarity
from tarmac.runtime import checkpoint

# A bucket whose outliers would fill more blocks than this is pruned before its blocks are paired.
CROWDED_BLOCKS = 8

_SLICE_BYTES = 2**20


def link_across_blocks(
    members: DataFrame, candidates: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return edges between labels, checking all same-bucket pairs that differ in block and label.

    Each task compares the relevant nodes of two blocks. `candidates` has their texts and sketches.
    """

    def link(table):
        old_labels = table["label"].to_numpy()
        new_labels = similarity.link(table, old_labels, table["block"].to_numpy())
        src, dst = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table({"a": src, "b": dst})

    members = checkpoint(members)
    is_open = (F.min("block") < F.max("block")) & (F.min("label") < F.max("label"))
    buckets = members.groupBy("bucket").agg(
        is_open.alias("open"), F.max_by("label", "centrality").alias("main")
    )
    is_outlier = (F.col("label") != F.col("main")).alias("stray")
    pending = members.join(checkpoint(buckets.filter("open")), "bucket")
    pending = checkpoint(
        pending.select("bucket", "node", "load", "block", "label", is_outlier)
    )
    pending = prune_unmatchable_nodes(pending, candidates, similarity, block_bytes)

    # Pair each block with its bucket's outliers, and with the other nodes too if it has outliers.
    targets = checkpoint(
        pending.groupBy("bucket", F.col("block").alias("host"))
        .agg(
            F.array_distinct(F.array(F.lit(True), ~F.bool_or("stray"))).alias("invited")
        )
        .select("bucket", "host", F.explode("invited").alias("stray"))
    )
    replicas = (
        pending.join(targets, ["bucket", "stray"])
        .filter(F.col("host") != F.col("block"))
        .select("node", "label", F.least("block", "host"), F.greatest("block", "host"))
        .toDF("node", "label", "low", "high")
        .distinct()
    )
    return (
        replicas.join(candidates, "node")
        .groupBy("low", "high")
        .applyInArrow(link, "a long, b long")
    )


def prune_unmatchable_nodes(
    pending: DataFrame, candidates: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Remove outliers from oversized buckets if they provably cannot link to another label.

    Millions of texts can share a bucket because of one common passage. An outlier can only share
    shingles that also occur under another label. Its similarity to any candidate is therefore at
    most the weight of those shingles divided by the sum of its own weight and the minimum unshared
    weight of a candidate. Computing this upper bound is linear in the word count and loses no link.
    """
    outlier_bytes = F.sum(F.when(F.col("stray"), F.col("load")))
    oversized_buckets = pending.groupBy("bucket").agg(outlier_bytes.alias("stray_load"))
    oversized_buckets = oversized_buckets.filter(
        F.col("stray_load") > CROWDED_BLOCKS * block_bytes
    )
    if not oversized_buckets.count():
        return pending

    members = checkpoint(pending.join(checkpoint(oversized_buckets), "bucket", "semi"))
    nodes = members.groupBy("node", "label").agg(F.bool_or("stray").alias("stray"))
    texts = checkpoint(nodes.join(candidates.select("node", "text"), "node"))
    shingles = _explode_shingles(texts, similarity)
    totals = checkpoint(shingles.groupBy("node").agg(F.sum("weight").alias("total")))
    min_totals = (
        members.join(totals, "node")
        .groupBy("bucket")
        .agg(F.min("total").alias("lightest"))
    )

    flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_common")
    )
    outlier_shingles = _explode_shingles(texts.filter("stray"), similarity)
    common = outlier_shingles.join(
        checkpoint(flags.filter("is_common")), "shingle", "semi"
    )
    weights = totals.join(
        common.groupBy("node").agg(F.sum("weight").alias("common")), "node"
    )

    min_unshared = F.greatest(F.col("lightest") - F.col("common"), F.lit(0.0))
    may_link = (
        F.col("common") / (F.col("total") + min_unshared) >= similarity.threshold - 1e-6
    )
    joined = pending.join(checkpoint(min_totals), "bucket", "left").join(
        weights, "node", "left"
    )
    filtered = joined.filter(~F.col("stray") | F.isnull("lightest") | may_link)
    return checkpoint(filtered.select(*pending.columns))


def _explode_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                bags = build_weighted_shingles(
                    batch["text"][chunk], similarity.shingle_words
                )
                row_indices = np.repeat(
                    np.arange(chunk.start, chunk.stop), np.diff(bags.offsets)
                )
                key_columns = {
                    name: batch[name].take(row_indices) for name in ("node", "label")
                }
                shingle_columns = {
                    "shingle": bags.elements.view(np.int64),
                    "weight": bags.weights,
                }
                yield pa.record_batch(key_columns | shingle_columns)

    return texts.mapInArrow(
        shingle_batches, "node long, label long, shingle long, weight double"
    )
