"""Partition rows by metadata into shards of equal byte size, using only built-in Spark functions.

A k-d tree splits each node along its widest dimension at the byte-weighted median, so queries for
one language, source or length range read few shards. A node with an odd number of shards splits at
the corresponding quantile next to the median. Ties between equal coordinates are broken by a hash,
so even a skewed value shared by a third of all rows can be split across shards.

Building the tree never sorts rows or shuffles them by node: all nodes of a level are split
together, using sums that are partially aggregated before the shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarmac.functions.numbers import finite_or_null
from tarmac.llm.selection import CutSearch, find_weighted_cuts
from tarmac.runtime import checkpoint, collect_bounded, create_local_df
from tarmac.sources.folders import write_parquet

# A sort key packs a coordinate and a tie-breaking hash into a double without losing precision.
_STEPS, _TIES = 2**20, 2**32
_SPLITS_SCHEMA = "shard int, dimension int, cut double, left_shards int"


class Split(NamedTuple):
    """A split of the node starting at `shard`: keys below `cut` go to its first `left_shards`."""

    shard: int
    dimension: int
    cut: float
    left_shards: int


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree: the splits at each level and the sort keys that route rows to shards."""

    dimensions: tuple[str, ...]
    shards: int
    levels: tuple[tuple[Split, ...], ...]
    sort_keys: Column

    def assign(self, df: DataFrame) -> DataFrame:
        """Add or replace the `shard` column without a shuffle. Also works on unseen rows."""
        points = df.select(F.struct("*").alias("row"), self.sort_keys.alias("keys"))
        root = self.levels[0][0] if self.levels else Split(0, 0, math.inf, 0)
        in_right_child = F.col("keys")[root.dimension] >= root.cut
        points = points.withColumn(
            "shard", F.when(in_right_child, root.left_shards).otherwise(0)
        )
        for splits in self.levels[1:]:
            points = _apply_splits(points, splits)
        return _unpack_row(points, "shard")


def fit_kd_tree(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    size: Column,
    keys: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    tolerance: float = 0.001,
) -> KdTree:
    """Fit a k-d tree with either `shards` leaves or `target_bytes` per leaf, measured by `size`.

    Numeric dimensions are min-max scaled over all rows; other types are hashed. Null and non-finite
    numbers sort first, and a null size counts as 0. Ties are broken by a hash of `keys`, so
    duplicate texts can land in different shards, while rows with equal keys and dimensions stay
    together. Each split is off by at most half a row or `tolerance` of a shard, so one very long
    text enlarges its shard. With fewer rows than shards, some shards stay empty. Empty input gives
    a tree with no splits.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    tie_breaker = F.pmod(F.xxhash64(*keys), F.lit(_TIES))
    coordinates = _encode_coordinates(df, list(dimensions.values()))
    sort_keys = F.array(
        *[(coord * _TIES + tie_breaker).cast("double") for coord in coordinates]
    )
    weight = F.coalesce(size.cast("long"), F.lit(0)).alias("weight")
    points = checkpoint(
        df.select(sort_keys.alias("keys"), weight, F.lit(0).alias("shard"))
    )
    total_bytes = points.agg(F.sum("weight")).first()[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    levels, shard_counts = [], {0: shards}
    while shard_counts := {
        start: count for start, count in shard_counts.items() if count > 1
    }:
        if levels:
            points = checkpoint(_apply_splits(points, levels[-1]))
        splits = _split_boxes(
            points,
            shard_counts,
            len(dimensions),
            tolerance * total_bytes / shards,
            shards,
        )
        levels.append(splits)
        left_counts = {split.shard: split.left_shards for split in splits}
        shard_counts = left_counts | {
            start + n: shard_counts[start] - n for start, n in left_counts.items()
        }
    return KdTree(tuple(dimensions), shards, tuple(filter(None, levels)), sort_keys)


def write_shards(df: DataFrame, tree: KdTree, path: str) -> DataFrame:
    """Write the rows as Parquet partitioned by shard. Large shards are written by several tasks."""
    return write_parquet(
        tree.assign(df).hint("rebalance", "shard"), path, partition_by="shard"
    )


def with_slots(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add or replace `slot`, the zero-based row number within each `shard`, sorted by `order_by`.

    A shard may span many partitions. Each task numbers its rows locally, then adds an offset from a
    lookup table with one row per task and shard. Tied rows get distinct slots.
    """
    sort_keys = [F.col(name).alias(f"key_{i}") for i, name in enumerate(order_by)]
    keyed_df = df.select(F.struct("*").alias("row"), "shard", *sort_keys)
    sorted_df = checkpoint(
        keyed_df.repartitionByRange(*keyed_df.columns[1:])
        .sortWithinPartitions(*keyed_df.columns[1:])
        .select("row", "shard", F.spark_partition_id(), F.monotonically_increasing_id())
        .toDF("row", "shard", "task", "number")
    )
    partition_stats = sorted_df.groupBy("shard", "task").agg(
        F.count("*").alias("rows"), F.min("number").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("task")
    ) - F.col("rows")
    offsets_df = partition_stats.select(
        "shard", "task", (preceding_rows - F.col("first")).alias("shift")
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), ["shard", "task"])
    return _unpack_row(
        joined_df.withColumn("slot", F.col("number") + F.col("shift")), "slot"
    )


def _encode_coordinates(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Encode each column as an integer coordinate in `[0, _STEPS)`."""
    types = [field.dataType for field in df.select(*columns).schema]
    numeric_columns = {
        i: finite_or_null(column.cast("double"))
        for i, column in enumerate(columns)
        if isinstance(types[i], NumericType)
    }
    coordinates = [F.pmod(F.xxhash64(column), F.lit(_STEPS)) for column in columns]
    bounds = [
        F.array(F.min(column), F.max(column)) for column in numeric_columns.values()
    ]
    for i, (low, high) in zip(
        numeric_columns, df.agg(*bounds).first() if bounds else ()
    ):
        scaled = (numeric_columns[i] - (low or 0.0)) / (
            high - low if high != low else 1.0
        )
        bucket = (
            F.floor(F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)) * (_STEPS - 2))
            + 1
        )
        coordinates[i] = F.when(scaled.isNotNull(), bucket).otherwise(0)
    return coordinates


def _split_boxes(
    points: DataFrame,
    shard_counts: dict[int, int],
    num_dims: int,
    tolerance_bytes: float,
    shards: int,
) -> tuple[Split, ...]:
    """Split each non-empty node. `shard_counts` maps a node's first shard to its shard count."""
    keys = [F.col("keys")[dim] for dim in range(num_dims)]
    node_stats = points.groupBy("shard").agg(
        F.sum("weight").alias("weight"),
        F.array(*map(F.min, keys)).alias("lows"),
        F.array(*map(F.max, keys)).alias("highs"),
    )
    split_dims, searches = {}, {}
    for node in collect_bounded(node_stats, shards, "boxes").to_pylist():
        if count := shard_counts.get(node["shard"]):
            bounds = list(zip(node["lows"], node["highs"]))
            widths = [high // _TIES - low // _TIES for low, high in bounds]
            dim = split_dims[node["shard"]] = widths.index(max(widths))
            searches[node["shard"]] = CutSearch(
                *bounds[dim], node["weight"] * (count // 2) / count
            )

    split_dims_df = create_local_df(
        points.sparkSession, split_dims.items(), "shard int, dimension int"
    )
    split_keys_df = points.join(F.broadcast(split_dims_df), "shard").select(
        F.col("shard").alias("group"), F.get("keys", "dimension").alias("key"), "weight"
    )
    cuts = find_weighted_cuts(split_keys_df, searches, tolerance_bytes)
    return tuple(
        Split(node, split_dims[node], cuts[node], shard_counts[node] // 2)
        for node in sorted(cuts)
    )


def _apply_splits(points: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Route points down one level. The broadcast is small: there are fewer splits than shards."""
    splits_df = create_local_df(points.sparkSession, splits, _SPLITS_SCHEMA)
    offset = F.when(
        F.get("keys", "dimension") >= F.col("cut"), F.col("left_shards")
    ).otherwise(0)
    joined_df = points.join(F.broadcast(splits_df), "shard", "left")
    return joined_df.withColumn("shard", F.col("shard") + offset).select(
        *points.columns
    )


def _unpack_row(df: DataFrame, extra_column: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_column`, replacing any field of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() != extra_column
    ]
    return df.select(*[F.col("row")[name].alias(name) for name in names], extra_column)
