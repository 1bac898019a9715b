"""Near-duplicate document clustering using DartMinHash LSH banding and exact verification.

Each distinct text is a *node*, and nodes whose sketches match in a band share a *bucket*. Every
candidate pair in a bucket is resolved without materializing pairs or collecting a whole bucket:

1. A node's *anchor* is the most central node that it shares a bucket with. An anchor's nodes are
   hash-partitioned into *blocks* of bounded size, and the anchor is replicated to each. One task
   per block links its nodes. This resolves small groups and connects huge ones in linear time.
2. If a bucket spans blocks and its nodes are not all connected yet, the affected nodes are
   compared, with one task per pair of blocks (see `open_buckets`). No candidate pair is dropped.
3. Connected components over the remaining edges give the final clusters.

All joins are plain joins between materialized tables, so adaptive execution can split skewed keys.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.columns import fingerprint, text_or_empty, make_unique_column_name
from tarmac.llm.components import connected_components, replace_with_roots
from tarmac.llm.open_buckets import link_across_blocks
from tarmac.llm.similarity import Similarity
from tarmac.runtime import checkpoint

BLOCK_BYTES = 4 * 2**20

# Shorter texts count as this size, which also bounds the number of nodes per block.
_MIN_NODE_BYTES = 2**11


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id and its cluster's `class_id` and `class_size`.

    A cluster is a set of transitively linked documents, and `class_id` is its minimum id. Full
    texts are compared, ignoring case and whitespace type. Null text is treated as empty, so all
    texts without words form one cluster. Duplicate rows are each counted. `class_id` is null only
    if every id in the cluster is null. Other columns are ignored; empty input returns no rows.
    """
    digests = _compute_digests(docs, id_column, text_column)
    clusters = _cluster_digests(digests, similarity, block_bytes)
    return digests.join(
        clusters.filter(F.col("class_size") > 1), "digest", "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("head.id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one full row with the minimum id from each cluster (see `cluster_near_duplicates`)."""
    clusters = _cluster_digests(
        _compute_digests(docs, id_column, text_column), similarity, block_bytes
    )
    representatives = clusters.filter(F.col("digest") == F.col("head.digest"))
    key = make_unique_column_name(docs, "row_key")
    keep_keys = representatives.select(
        fingerprint(F.col("head.id"), F.col("digest")).alias(key)
    )
    row_key = fingerprint(F.col(id_column), fingerprint(text_or_empty(text_column)))
    return (
        docs.withColumn(key, row_key)
        .join(keep_keys, key, "semi")
        .dropDuplicates([key])
        .drop(key)
    )


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_or_empty(text_column)
    return docs.select(F.col(id_column), text, fingerprint(text)).toDF(
        "id", "text", "digest"
    )


def _cluster_digests(
    digests: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return `digest`, `head` (representative id and digest) and `class_size` per distinct text."""
    nodes = _build_nodes(digests, similarity)
    members = _find_bucket_members(nodes, similarity)
    assignments, anchors = _assign_anchors(members, block_bytes)
    candidates = _with_texts(assignments.join(nodes, "node"), digests)
    labels = _link_within_blocks(candidates, anchors, similarity)

    # An anchor's id is used as a label in other blocks, regardless of its label in its own block.
    aliases = labels.join(anchors, labels.node == anchors.anchor, "semi").select(
        "node", "label"
    )
    cross_edges = link_across_blocks(
        members.join(labels, "node"), candidates, similarity, block_bytes
    )
    resolved = replace_with_roots(
        labels, "label", connected_components(aliases.union(cross_edges))
    )

    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "digest")
    linked = checkpoint(
        resolved.join(nodes.select("node", "copies", sort_key.alias("own")), "node")
    )
    stats = linked.groupBy("label").agg(
        F.min("own").alias("head"), F.sum("copies").alias("size")
    )
    return checkpoint(
        nodes.join(
            linked.select("node", "label").join(checkpoint(stats), "label"),
            "node",
            "left",
        )
        .select("digest", F.coalesce("head", sort_key), F.coalesce("size", "copies"))
        .toDF("digest", "head", "class_size")
    )


def _build_nodes(digests: DataFrame, similarity: Similarity) -> DataFrame:
    """Deduplicate identical texts. Sketches are computed map-side to avoid shuffling the texts."""

    @F.arrow_udf("binary")
    def sketch(texts: pa.Array) -> pa.Array:
        return similarity.sketch(texts)

    nbytes = F.greatest(F.octet_length("text"), F.lit(_MIN_NODE_BYTES))
    sketched = digests.select(
        "id", "digest", sketch("text").alias("sketch"), nbytes.alias("load")
    )
    deduplicated = sketched.groupBy("digest", "sketch", "load").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return checkpoint(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def _find_bucket_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of multi-node buckets. `centrality` sums a node's bucket sizes."""
    band, width = F.col("band"), similarity.band_width
    bucket = F.xxhash64(band, F.substring("sketch", band * width + 1, width)).alias(
        "bucket"
    )
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    entries = bands.select(bucket, "node", "load")
    shared_buckets = checkpoint(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return checkpoint(
        entries.join(shared_buckets, "bucket").select(*entries.columns, centrality)
    )


def _assign_anchors(
    members: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node's `anchor` and `block`, and each anchor's number of `blocks`."""
    most_central = F.max(F.struct("centrality", "node")).alias("central")
    centres = checkpoint(members.groupBy("bucket").agg(most_central))
    by_node = members.join(centres, "bucket").groupBy("node", "load")
    assignments = checkpoint(by_node.agg(F.max("central")["node"].alias("anchor")))
    num_blocks = F.ceil(F.sum("load") / block_bytes).alias("blocks")
    anchors = checkpoint(assignments.groupBy("anchor").agg(num_blocks))
    block_id = _make_block_id(F.pmod(F.xxhash64("node"), F.col("blocks")))
    return (
        assignments.join(anchors, "anchor").select("node", "anchor", block_id),
        anchors,
    )


def _make_block_id(block_index: Column) -> Column:
    return F.xxhash64("anchor", block_index).alias("block")


def _with_texts(nodes: DataFrame, digests: DataFrame) -> DataFrame:
    """Join each node's text from its first copy. The id in the key avoids skew from duplicates."""
    join_key = fingerprint(F.col("id"), F.col("digest")).alias("key")
    joined = nodes.select(join_key, "node", "anchor", "block", "sketch").join(
        digests.select(join_key, "text"), "key"
    )
    return checkpoint(joined.dropDuplicates(["key"]).drop("key"))


def _link_within_blocks(
    candidates: DataFrame, anchors: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each node's `block` and `label`: a node it is connected to, preferring the anchor."""

    def link_block(table):
        nodes = table["node"].to_numpy()
        anchor = table["anchor"][0].as_py()
        labels = similarity.link(table, nodes, nodes)
        labels[labels == labels[nodes == anchor][0]] = anchor
        labelled = table.select(["node", "block"]).append_column(
            "label", pa.array(labels)
        )
        return labelled.filter(table["resident"])

    anchor_replicas = (
        candidates.select("node", F.col("block").alias("home"), "sketch", "text")
        .join(anchors, F.col("node") == F.col("anchor"))
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block", _make_block_id(F.col("number")))
        .filter(F.col("block") != F.col("home"))
        .select(*candidates.columns, F.lit(False))
    )
    blocks = (
        candidates.withColumn("resident", F.lit(True))
        .union(anchor_replicas)
        .groupBy("block")
    )
    return checkpoint(
        blocks.applyInArrow(link_block, "node long, block long, label long")
    )
