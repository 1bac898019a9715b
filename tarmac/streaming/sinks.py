"""Streaming sinks whose result does not depend on arrival order, batch sizes or restarts.

Spark may replay the last micro-batch after a restart. Every sink here is idempotent, so a replay
does not duplicate rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tarmac.operators.groups import top_n_per_group
from tarmac.streaming.job import StreamJob


def publish_aggregate(
    aggregate_df: DataFrame, job: StreamJob, finish: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """After each batch, apply `finish` to a complete, low-cardinality aggregate and publish it."""
    snapshots = job.snapshots()

    def publish(batch_df: DataFrame, _batch_id: int) -> None:
        with snapshots.publishing() as staging_dir:
            finish(batch_df).write.parquet(staging_dir)

    return aggregate_df.writeStream.outputMode("complete").foreachBatch(publish)


def publish_upserts(
    aggregate_df: DataFrame, job: StreamJob, keys: Sequence[str]
) -> DataStreamWriter:
    """After each batch, upsert the updated groups and publish a full snapshot.

    State is read only for the updated groups; the others are copied from the previous snapshot.
    """
    snapshots = job.snapshots()

    def publish(groups_df: DataFrame, _batch_id: int) -> None:
        if snapshots.numbers():
            previous_df = job.latest(groups_df.schema).withColumn("_age", F.lit(1))
            combined_df = previous_df.union(groups_df.withColumn("_age", F.lit(0)))
            groups_df = top_n_per_group(combined_df, keys, ["_age"], 1).drop(
                "_age", "place"
            )
        with snapshots.publishing() as staging_dir:
            groups_df.write.parquet(staging_dir)

    return aggregate_df.writeStream.outputMode("update").foreachBatch(publish)


class RunningSums:
    """Running totals per key across batches, for rows only available inside `foreachBatch`."""

    def __init__(self, job: StreamJob, keys: Sequence[str]):
        self._job = job
        self._snapshots = job.snapshots()
        self._keys = list(keys)

    def add(self, sums_df: DataFrame, batch_id: int) -> None:
        """Add a batch's sums to the totals and publish them. Skip batches already committed."""
        committed_ids = self._snapshots.numbers()
        if committed_ids and committed_ids[-1] >= batch_id:
            return
        if committed_ids:
            measures = [
                F.sum(name).alias(name)
                for name in sums_df.columns
                if name not in self._keys
            ]
            sums_df = (
                self._job.latest(sums_df.schema)
                .union(sums_df)
                .groupBy(*self._keys)
                .agg(*measures)
            )
        with self._snapshots.publishing(batch_id) as staging_dir:
            sums_df.write.parquet(staging_dir)
