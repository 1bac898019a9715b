"""Spark runtime utilities: shared storage, checkpointing and size-limited collects."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class ResultTooLargeError(ValueError):
    """Raised when a result that must fit on one machine exceeds its size limit."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    Only local sessions may leave `spark.checkpoint.dir` unset; they use a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tarmac-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit location."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint directory so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class ObservedMetrics:
    """Named metrics from `observe`. Reading one blocks until the action computing it finishes."""

    def __init__(self, observation: Observation):
        self._observation = observation

    def __getitem__(self, name: str) -> int:
        return self._observation.get[name] or 0


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, ObservedMetrics]:
    """Attach aggregate metrics to be computed during the next action on the returned DataFrame.

    Recomputation after executor loss can double-count rows, so use observed metrics for reporting
    and upper bounds, not for results. Spark discards them if a downstream shuffle in the same query
    is empty.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), ObservedMetrics(observation)


def log_preview(rows: DataFrame, num_rows: int = 5) -> DataFrame:
    """Log up to `num_rows` arbitrary rows of a materialized result and return it unchanged."""
    for row in rows.take(num_rows):
        log.info("%s", row)
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_input_partitions(rows: DataFrame) -> int:
    """Return the number of input partitions. Triggers no job unless `rows` involves a shuffle."""
    return rows.rdd.getNumPartitions()


def repartition_if_requested(rows: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition `rows` evenly if `num_partitions` is given; otherwise return them unchanged.

    Useful before expensive work on an input with few partitions, such as a single gzip file.
    """
    return rows.repartition(num_partitions) if num_partitions else rows


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a result as an Arrow table, raising rather than truncating above `max_rows`."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ResultTooLargeError(f"there are more than {max_rows:,} {description}")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a model, that can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
