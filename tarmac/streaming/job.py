"""Run a streaming job and manage the folder that holds its checkpoint and output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tarmac.sources.folders import Folder, VersionedFolder, read_parquet

# Retain recently superseded snapshots, as readers may still be using them.
RETAINED_SNAPSHOTS = 10


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's folder and trigger. Reusing a folder resumes from its checkpoint.

    With an `interval` such as `"1 minute"`, the job runs until it is stopped. Without one, it
    processes all available data and terminates.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    def run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID.

        The callback must be idempotent, as the last batch may be replayed.
        """
        self.run(stream_df.writeStream.foreachBatch(process_batch))

    def snapshots(self) -> VersionedFolder:
        return VersionedFolder(Folder(self.spark, self.output), keep=RETAINED_SNAPSHOTS)

    def latest(self, schema: StructType | str) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if none has been published."""
        return read_parquet(self.spark, self.snapshots().paths()[-1:], schema)
