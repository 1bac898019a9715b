"""Read and write folders of text files as DataFrames with a `line` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.fields import NULL_TOKEN
from tarmac.sources.folders import Folder, escape_glob
from tarmac.sources.tables import create_rate_limited_reader

COMPRESSION_SUFFIXES = ("bz2", "gz", "deflate", "lz4", "snappy", "zst")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Input split size for reading numbered lines. Changing it changes the line IDs.
SPLIT_BYTES = 32 * 2**20

# Spark stores a row's index within its partition in the low 33 bits of a monotonically
# increasing ID.
_ROWS_PER_PARTITION = 2**33

# Leaves room for eight million splits above any file's base ID.
_BASE_ID_MODULUS = 2**63 - 2**56


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as `file_name` and `line` columns, decompressing by file extension."""
    return spark.read.text(paths).select(_file_name(), F.col("value").alias("line"))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder as a stream with `file_name` and `line` columns."""
    stream_df = create_rate_limited_reader(spark, files_per_batch).text(folder)
    return stream_df.select(_file_name(), F.col("value").alias("line"))


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each new file in a folder, without opening the files."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        create_rate_limited_reader(spark, files_per_batch)
        .load(folder, "binaryFile", schema)
        .select("path")
    )


def collect_file_paths(files_df: DataFrame) -> list[str]:
    """Collect the glob-escaped paths of one `stream_files` batch, for `read_numbered_lines`."""
    return [escape_glob(path) for path in files_df.toArrow()["path"].to_pylist()]


def read_numbered_lines(
    spark: SparkSession, paths: str | list[str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like `read_lines`, but add a `line_id` that orders each file's lines, with no extra pass.

    An ID is a hash of the file's name and size, plus an offset derived from the split index and the
    line's position in that split. It is therefore independent of other files, the folder and the
    cluster. The probability of an ID collision between files is about files * lines / 10**19.
    """
    lines_df = _with_fixed_splits(spark, split_bytes).read.text(paths)
    base_id = (
        F.xxhash64("_metadata.file_name", "_metadata.file_size") % _BASE_ID_MODULUS
    )
    split_index = F.expr(f"_metadata.file_block_start DIV {split_bytes}")
    offset = (
        split_index * _ROWS_PER_PARTITION
        + F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    )
    numbered_df = lines_df.select(base_id + offset, _file_name(), "value")
    # A union inherits the session of its left operand, while the scan still uses the split
    # settings of its own session.
    return spark.sql("SELECT 0L AS line_id, '' AS file_name, '' AS line LIMIT 0").union(
        numbered_df
    )


def _with_fixed_splits(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Clone the session so that each task reads one split, regardless of the number of cores."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def compute_content_digests(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each non-empty file's `file_name` and an order-independent `digest` of its lines."""
    by_file = spark.read.text(paths).groupBy("_metadata.file_path", _file_name())
    digest = F.sum(F.xxhash64("value").cast("decimal(38)")).alias("digest")
    return by_file.agg(digest).select("file_name", "digest")


def strip_compression_suffix(name: Column) -> Column:
    """Remove the compression suffix from a file name, so that `a.csv.bz2` becomes `a.csv`."""
    suffix = F.substring_index(name, ".", -1)
    stem = F.left(name, F.length(name) - F.length(suffix) - 1)
    return F.when(
        name.contains(".") & suffix.isin(*COMPRESSION_SUFFIXES), stem
    ).otherwise(name)


def _file_name() -> Column:
    # Spark reports URI-encoded file names, in which a plus sign must not be decoded as a space.
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return strip_compression_suffix(
        F.when(name.contains("%"), decoded).otherwise(name)
    ).alias("file_name")


def write_lines(lines: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write the `line` column verbatim to a new folder, one file per partition."""
    # Readers strip a byte order mark (BOM) at the start of a file, so prepend an extra one if the
    # first line itself starts with a BOM.
    is_first_line = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    bom = F.when(
        is_first_line & F.col("line").startswith(BYTE_ORDER_MARK),
        F.lit(BYTE_ORDER_MARK),
    )
    writer = lines.select(F.concat_ws("", bom, "line")).write.option(
        "maxRecordsPerFile", 0
    )
    with Folder(lines.sparkSession, folder).publishing() as staging_dir:
        writer.text(staging_dir, compression=compression)


def write_single_file(lines: DataFrame, folder: str) -> None:
    """Write the lines to exactly one file, which is empty if there are no lines.

    A single file requires a single write task. The shuffle keeps the scan and its filters parallel,
    whereas `coalesce(1)` would run them in that task too.
    """
    write_lines(lines.select("line").repartition(1), folder)


def write_balanced_files(lines: DataFrame, folder: str, n_files: int) -> None:
    """Distribute the lines round-robin across `n_files` files, so content cannot cause skew."""
    write_lines(lines.select("line").repartition(n_files), folder)


def count_lines_per_file(spark: SparkSession, folder: str, n_files: int) -> DataFrame:
    """Return `file_no` and `n_lines` for `write_balanced_files` output; unwritten files get 0."""
    file_no = (
        F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("int").alias("file_no")
    )
    counts_df = spark.read.text(folder).groupBy("_metadata.file_name").count()
    zero_counts_df = spark.range(n_files, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    combined_df = counts_df.select(file_no, "count").union(zero_counts_df)
    return combined_df.groupBy("file_no").agg(F.sum("count").alias("n_lines"))


def write_delimited(
    df: DataFrame, folder: str, header: Sequence[str], compression: str | None = "bzip2"
) -> None:
    """Write typed rows as CSV files that each start with `header`.

    Nulls are written as `NA` and empty strings as empty fields. Line breaks in strings become
    spaces so that each row stays on one line. Strings are quoted only if they contain a comma or a
    double quote.
    """
    fields = [
        (_replace_line_breaks(F.col(name)) if dtype == "string" else F.col(name)).alias(
            header_name
        )
        for (name, dtype), header_name in zip(df.dtypes, header, strict=True)
    ]
    with Folder(df.sparkSession, folder).publishing() as staging_dir:
        df.select(*fields).write.csv(
            staging_dir,
            header=True,
            compression=compression,
            nullValue=NULL_TOKEN,
            emptyValue="",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def _replace_line_breaks(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))
