"""Search a sharded vector index with an arbitrarily large set of queries.

Rows are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Queries are
hash-partitioned into blocks the same way, and blocks are assigned to parallel groups (*lanes*). A
shuffle replicates each shard to every lane, and the lane's blocks are then streamed against it.
Nothing is broadcast, and a task holds only one shard and one block in memory at a time.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numbers import is_finite
from tarmac.llm.columns import get_shuffle_partitions
from tarmac.runtime import checkpoint, get_task_slots

_QUERIES_PER_BLOCK = 2**13
_QUERIES_PER_LANE = 2**17

# Takes a query id and vector, and returns its top matches in one shard as a dict of columns.
ShardSearch = Callable[[int, np.ndarray], dict[str, np.ndarray]]


def usable_vectors(
    df: DataFrame, id_column: str, vector_column: str, non_zero: bool = False
) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and finite values, deduplicated by id."""
    valid_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).filter(F.col("id").isNotNull() & F.forall("vector", is_finite))
    if non_zero:
        valid_df = valid_df.filter(F.exists("vector", lambda x: x != 0))
    return checkpoint(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def build_shards(
    vectors_df: DataFrame,
    shard_rows: int,
    build_fn: Callable[[np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Build one row per shard with `dims`, `shard`, sorted `ids` and the fields from `build_fn`."""
    num_shards = max(1, math.ceil(vectors_df.count() / shard_rows))
    return checkpoint(
        _pack_vectors(vectors_df, num_shards, build_fn, schema).withColumnRenamed(
            "part", "shard"
        )
    )


def search_shards(
    index_df: DataFrame,
    queries_df: DataFrame,
    load_shard: Callable[[dict], ShardSearch],
    schema: str,
    order_by: Column,
    k: int,
) -> DataFrame:
    """Return each query's top `k` across shards of its dimension, breaking ties by lowest `vec_id`."""
    spark = index_df.sparkSession
    num_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    num_queries = queries_df.count()
    num_lanes = max(
        math.ceil(num_queries / _QUERIES_PER_LANE),
        get_task_slots(spark) // num_shards,
        1,
    )
    num_blocks = num_lanes * max(
        math.ceil(num_queries / num_lanes / _QUERIES_PER_BLOCK), 1
    )
    blocks_df = _pack_vectors(
        queries_df,
        num_blocks,
        lambda matrix: {"queries": matrix.tobytes()},
        "queries binary",
    )
    blocks_df = blocks_df.withColumn("lane", F.col("part") % num_lanes).drop("part")

    def replicate_rows(df: DataFrame, column_name: str, num_copies: int) -> DataFrame:
        return df.withColumn(
            column_name, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for _, lane_rows in groupby(rows, itemgetter("shard", "lane", "dims")):
            if (shard := next(lane_rows))["queries"] is None:
                search_shard = load_shard(shard)
                yield from (_search_block(block, search_shard) for block in lane_rows)

    num_partitions = min(
        num_shards * num_lanes,
        max(get_shuffle_partitions(spark), get_task_slots(spark)),
    )
    matches_df = (
        replicate_rows(index_df, "lane", num_lanes)
        .unionByName(
            replicate_rows(blocks_df, "shard", num_shards), allowMissingColumns=True
        )
        .repartitionById(num_partitions, F.col("shard") * num_lanes + F.col("lane"))
        .sortWithinPartitions("shard", "lane", "dims", F.isnotnull("queries"))
        .mapInArrow(search_partition, f"query_id long, {schema}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), *matches_df.columns[1:]
    )
    return ranked_df.filter(F.col("rank") <= k)


def _pack_vectors(
    vectors_df: DataFrame, num_buckets: int, build_fn: Callable, schema: str
) -> DataFrame:
    def pack_group(key, group):
        dims, bucket = (value.as_py() for value in key)
        group = group.sort_by("id")
        matrix = (
            group["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), dims)
        )
        metadata = {
            "dims": dims,
            "part": bucket,
            "ids": group["id"].to_numpy().tobytes(),
        }
        return pa.Table.from_pylist([metadata | build_fn(matrix)])

    dims = F.size("vector").cast("long")
    bucket = F.pmod(F.xxhash64("id"), F.lit(num_buckets))
    groups = vectors_df.withColumns({"dims": dims, "part": bucket}).groupBy(
        "dims", "part"
    )
    packed_df = groups.applyInArrow(
        pack_group, f"dims long, part long, ids binary, {schema}"
    )
    return packed_df.withColumn("part", F.col("part").cast("int"))


def _search_block(block: dict, search_shard: ShardSearch) -> pa.RecordBatch:
    query_ids = np.frombuffer(block["ids"], np.int64)
    queries = np.frombuffer(block["queries"]).reshape(len(query_ids), block["dims"])
    results = [
        search_shard(query_id, query) for query_id, query in zip(query_ids, queries)
    ]
    columns = {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
    match_counts = [len(result["vec_id"]) for result in results]
    return pa.record_batch({"query_id": np.repeat(query_ids, match_counts)} | columns)
