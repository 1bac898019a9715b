"""Detect an archive's format from its folder and read its current snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.folders import Folder, VersionedFolder
from tarmac.sources.ingest import TableWithQuarantine
from tarmac.sources.revised_archive import RevisedArchive
from tarmac.sources.split_archive import PARTITION_COLUMN, PartitionedArchive

_SENTINEL_FILE = "_sentinel"


def write_with_sentinel(df: DataFrame, path: str, sentinel: int) -> None:
    """Atomically write rows that encode null as `sentinel`, recording it in a sidecar file."""
    with Folder(df.sparkSession, path).publishing() as staging_path:
        df.write.parquet(staging_path)
        Folder(df.sparkSession, staging_path).write_note(_SENTINEL_FILE, str(sentinel))


def open_archive(folder: Folder) -> DataFrame:
    """Read the current rows of any type of archive, or of the output archive in a stream's folder.

    Excludes earlier versions, superseded rows, quarantined lines and set-aside reports. A sentinel
    value is converted to null only if the archive records it in a sidecar file.
    """
    spark, path = folder.spark, folder.path
    if (folder / "checkpoint").exists():
        return open_archive(folder / "output")
    if (table := TableWithQuarantine(spark, path)).exists():
        return table.rows()
    if (revised_archive := RevisedArchive(spark, path)).exists():
        return revised_archive.rows()
    if VersionedFolder(folder).has(0):
        return PartitionedArchive(spark, path).read().drop(PARTITION_COLUMN)

    df = spark.read.parquet(path)
    if not (folder / _SENTINEL_FILE).exists():
        return df
    sentinel = F.lit(folder.read_note(_SENTINEL_FILE))
    decoded_columns = {
        name: F.nullif(name, sentinel.cast(dtype)) for name, dtype in df.dtypes
    }
    return df.withColumns(decoded_columns)
