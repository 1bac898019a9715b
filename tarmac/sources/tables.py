"""Named Parquet tables in a data folder. A table is one file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tarmac.runtime import get_task_slots
from tarmac.sources.folders import Folder

_BATCH_BYTES_PER_CORE = 2**31


def contains_tables(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Parquet tables rather than text files."""
    return bool(Folder(spark, folder).find("*.parquet"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, starting with its existing files and picking up new ones."""
    reader = create_rate_limited_reader(spark, files_per_batch).schema(
        read_table(spark, data_dir, name).schema
    )
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_rate_limited_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that caps micro-batch size, so an interruption loses only minutes of work.

    Unless `files_per_batch` is given, the batch size in bytes scales with the number of cores.
    """
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger", get_task_slots(spark) * _BATCH_BYTES_PER_CORE
    )
