"""A Parquet archive partitioned by a string column."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import hash_keys
from tarmac.runtime import observe
from tarmac.sources.folders import (
    Folder,
    VersionedFolder,
    read_parquet,
    read_schema,
    write_schema,
)

PARTITION_COLUMN = "subfolder"

# Each scan task keeps one output file open per hot key. Capping the number of hot keys bounds task
# memory, and requiring a minimum fraction of the rows avoids small files.
_MAX_HOT_KEYS = 16
_HOT_KEY_FRACTION = 0.01

# Each open file buffers one page per column. Small pages keep total memory below that of a sort.
_SMALL_PAGE_OPTIONS = {"parquet.page.size": 32 * 2**10}


class PartitionedArchive:
    """An archive partitioned by a column, so that each value's rows can be read independently.

    Nulls and empty strings share a partition. The column is also stored in the data files, so its
    values round-trip regardless of how the file system normalizes directory names.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(Folder(spark, path))

    def write(self, df: DataFrame, column: str) -> None:
        """Replace the archive's contents with `df`, partitioned by `column`.

        Hot keys span many files anyway, so their rows are written directly by the scan tasks. Only
        the remaining keys are shuffled, to compact each into a few files. `df` is evaluated once
        for each of the two writes and must be deterministic.
        """
        is_hot = _is_hot_key(df, column)
        hot_df = _with_concurrent_writers(df.filter(is_hot))
        cold_df = df.filter(~is_hot).hint("rebalance", column)
        with self._versions.publishing() as staging_dir:
            _create_partitioned_writer(hot_df, column).options(
                **_SMALL_PAGE_OPTIONS
            ).parquet(staging_dir)
            _create_partitioned_writer(cold_df, column).mode("append").parquet(
                staging_dir
            )
            write_schema(Folder(self._spark, staging_dir), df.schema)

    def read(self) -> DataFrame:
        """Read all rows, including the `subfolder` partition column."""
        current = self._current()
        schema = read_schema(current).add(PARTITION_COLUMN, "string")
        return self._spark.read.schema(schema).parquet(current.path)

    def read_one(self, value: str | None) -> DataFrame:
        """Read the partition for `value` without listing or opening any other partition."""
        current = self._current()
        encoded_value = _encode_partition_value(F.lit(value).cast("string"))
        partition_dir = f"{PARTITION_COLUMN}={self._spark.range(1).select(encoded_value).first()[0]}"
        return read_parquet(
            self._spark, current.find(partition_dir), read_schema(current)
        )

    def _current(self) -> Folder:
        paths = self._versions.paths()
        if not paths:
            raise FileNotFoundError(f"{self._versions.folder.path} holds no archive")
        return Folder(self._spark, paths[-1])


def _is_hot_key(df: DataFrame, column: str) -> Column:
    """Return a non-null predicate matching hot keys. Detecting them scans only `column`."""
    key_hash = hash_keys([column])
    hashes_df, metrics = observe(df.select(key_hash.alias("digest")), n=F.count("*"))
    counts_df = hashes_df.groupBy("digest").count()
    top_keys = counts_df.orderBy(F.desc("count"), "digest").take(_MAX_HOT_KEYS)
    return key_hash.isin(
        [value for value, n in top_keys if n >= _HOT_KEY_FRACTION * metrics["n"]]
    )


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Bind `df` to a cloned session whose tasks write files for all hot keys concurrently."""
    spark = df.sparkSession
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    # A task falls back to sorting as soon as it has this many files open.
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_HOT_KEYS + 1)
    # A union inherits the session of its left operand.
    return read_parquet(session, [], df.schema).union(df)


def _create_partitioned_writer(df: DataFrame, column: str) -> DataFrameWriter:
    return df.withColumn(
        PARTITION_COLUMN, _encode_partition_value(F.col(column))
    ).write.partitionBy(PARTITION_COLUMN)


def _encode_partition_value(value: Column) -> Column:
    """Encode a value as a directory name, keeping simple uppercase codes and hashing other text.

    This keeps `SFO`, `sfo` and `SFO ` distinct on file systems that ignore case or trailing spaces,
    and keeps long values within the file name length limit.
    """
    return (
        F.when(value.isNull() | (value == ""), "no-value")
        .when(value.rlike(r"\A[A-Z][A-Z0-9]{0,31}\z"), value)
        .otherwise(F.concat(F.lit("sha-"), F.sha2(value, 256)))
    )
