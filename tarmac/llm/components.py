"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import named_struct
from tarmac.runtime import checkpoint

MAX_UNION_FIND_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Map each `node` that has an edge to another node to the `root` of its component.

    `edges` has two integer columns. In each iteration, every node is relabelled with its
    minimum-hash neighbour and nodes with the same label are merged (Łącki, Mirrokni and Włodarczyk,
    "Connected Components at Scale via Local Contractions", 2018). Even long chains shrink
    geometrically. Once at most `max_local_edges` edges remain, a single task runs union-find.
    Adjacency lists are never materialised: the minimum is partially aggregated before the shuffle,
    and adaptive query execution splits skewed joins.
    """
    a, b = F.col("a"), F.col("b")
    edges = checkpoint(edges.toDF("a", "b").filter(a != b))
    mappings = []
    while edges.count() > max_local_edges:
        pairs = [
            named_struct(node=node, near=neighbour)
            for node in (a, b)
            for neighbour in (a, b)
        ]
        root = F.min_by("near", F.xxhash64(F.lit(len(mappings)), "near")).alias("root")
        mappings.append(
            checkpoint(
                edges.select(F.inline(F.array(*pairs))).groupBy("node").agg(root)
            )
        )
        merged = replace_with_roots(
            replace_with_roots(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter(a != b)
        edges = checkpoint(
            merged.select(F.least(a, b), F.greatest(a, b)).toDF("a", "b").distinct()
        )

    roots = edges.repartition(1).mapInArrow(_union_find, "node long, root long")
    while mappings:
        roots = checkpoint(replace_with_roots(mappings.pop(), "root", roots))
    return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    lookup_df = roots.select(
        F.col("node").alias(column), F.col("root").alias("new_name")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("new_name", column)).select(
        *df.columns
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(*batch.to_pydict().values()):
            low, high = sorted([find_root(a), find_root(b)])
            parents[high] = low
    if nodes := list(parents):
        yield pa.record_batch(
            {"node": nodes, "root": [find_root(node) for node in nodes]}
        )
