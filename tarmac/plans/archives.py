"""Jobs that build typed Parquet archives from raw lines and update them incrementally.

The `output` of any of these jobs can be the `source` of any job that reads typed flight records.
Where available, `partitions` parallelises parsing of inputs with few splits, such as a gzip file.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    COLUMNS,
    FLIGHT_DATE_COLUMNS,
    FLIGHT_KEY,
    PLAIN_LAYOUT,
    QUOTED_LAYOUT,
    REPORT_ORDER_COLUMNS,
)
from tarmac.functions.fields import SENTINEL
from tarmac.operators.cleaning import fill_nulls
from tarmac.plans.inputs import (
    LINES_TABLE,
    REPORTS_TABLE,
    flight_records,
    load_numbered_lines,
    raw_lines,
)
from tarmac.runtime import (
    ObservedMetrics,
    repartition_if_requested,
    observe,
    make_scratch_path,
)
from tarmac.sources.delimited import BAD, GOOD, HEADER
from tarmac.sources.folders import Folder
from tarmac.sources.ingest import FileArchive, TableWithQuarantine, load_clean_files
from tarmac.sources.reopening import write_with_sentinel
from tarmac.sources.revised_archive import RevisedArchive
from tarmac.sources.split_archive import PartitionedArchive
from tarmac.sources.tables import contains_tables, read_table

log = logging.getLogger(__name__)

# Maximum number of files with bad lines to log per load. `FileArchive.files` has the full list.
_MAX_BAD_FILES_LOGGED = 100


def parse_sentinel_records(
    lines: DataFrame, **extra_metrics: Column
) -> tuple[DataFrame, ObservedMetrics]:
    """Parse valid lines into typed rows, replacing `NA` with the sentinel.

    The next action on the rows populates the returned metrics: `n_invalid` and `n_headers` count
    the dropped lines, and any `extra_metrics` are computed over all lines.
    """
    status = F.col("status")
    classified, metrics = observe(
        PLAIN_LAYOUT.classify(lines.select("line")),
        n_invalid=F.count_if(status == BAD),
        n_headers=F.count_if(status == HEADER),
        **extra_metrics,
    )
    return fill_nulls(PLAIN_LAYOUT.typed(classified.filter(status == GOOD))), metrics


def text_to_parquet_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Convert raw lines to a Parquet archive with a sentinel in place of nulls, and read it back.

    The archive records its sentinel so that downstream jobs read it as null. Logs the number of
    dropped lines and the size before and after conversion.
    """
    output = output or make_scratch_path(spark, "archive")
    text_bytes = F.sum(F.octet_length("line") + 1)
    lines = repartition_if_requested(raw_lines(spark, source), partitions)
    records, metrics = parse_sentinel_records(lines, n_bytes=text_bytes)
    write_with_sentinel(records, output, SENTINEL)
    log.info(
        "left out %d invalid lines and %d headers",
        metrics["n_invalid"],
        metrics["n_headers"],
    )
    log.info(
        "%d bytes as text, %d as Parquet",
        metrics["n_bytes"],
        Folder(spark, output).size(),
    )
    return spark.read.parquet(output)


def typed_ingest_with_quarantine(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Load raw lines into a typed table with native nulls, quarantining malformed lines.

    Returns the typed rows. Use `TableWithQuarantine.quarantine` to read the quarantined lines.
    """
    table = TableWithQuarantine(spark, output or make_scratch_path(spark, "ingest"))
    table.create(
        QUOTED_LAYOUT,
        repartition_if_requested(load_numbered_lines(spark, source), partitions),
    )
    return table.rows()


def strict_file_validation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    fail_on_bad: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Load only files with no malformed lines, and return a validation report for all files.

    With `fail_on_bad`, any malformed line fails the whole load before anything is written.
    """
    output = output or make_scratch_path(spark, "accepted")
    lines = repartition_if_requested(load_numbered_lines(spark, source), partitions)
    return load_clean_files(lines, QUOTED_LAYOUT, output, fail_on_bad)


def archive_append_new_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append new source files to the archive in `output`, and return a summary of the archive.

    Run this for every incoming batch. It is idempotent: files already ingested are skipped, and an
    interrupted run can safely be retried.
    """
    return summarise_archive(
        ingest_new_files(spark, source, output or make_scratch_path(spark, "archive"))
    )


def open_flight_archive(spark: SparkSession, path: str) -> FileArchive:
    """Return the archive of ingested files at `path`, which need not exist yet."""
    return FileArchive(spark, path, QUOTED_LAYOUT, FLIGHT_DATE_COLUMNS)


def ingest_new_files(spark: SparkSession, source: str, output: str) -> FileArchive:
    """Append new files to an archive from a raw lines table or a directory of text files."""
    archive = open_flight_archive(spark, output)
    if contains_tables(spark, source):
        report_bad_lines(archive.append(read_table(spark, source, LINES_TABLE)))
    else:
        report_bad_lines(archive.append_folder(source))
    return archive


def report_bad_lines(files: DataFrame) -> None:
    """Log the ingested files with the most bad lines. The lines themselves are quarantined."""
    bad_files = files.filter(F.col("n_bad") > 0).select(
        "file_name", "n_bad", "first_bad_line_id"
    )
    top_bad_files = bad_files.orderBy(F.desc("n_bad"), "file_name").take(
        _MAX_BAD_FILES_LOGGED
    )
    for row in top_bad_files:
        log.info("%s has %d bad lines, of which line %d is the first", *row)
    if len(top_bad_files) == _MAX_BAD_FILES_LOGGED:
        log.info(
            "%d files have bad lines in all; the archive lists them", bad_files.count()
        )


def summarise_archive(archive: FileArchive) -> DataFrame:
    """Return the flight count and total arrival delay per source file and year."""
    by_file = archive.rows().groupBy("file_name", "year")
    return by_file.agg(
        F.count("*").alias("n"), F.sum("arr_delay").alias("total_arr_delay")
    )


def archive_upsert_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    records: str | None = None,
) -> DataFrame:
    """Upsert new flights and corrections into the archive in `output`.

    `output` may be an archive of ingested files. A new archive is initialised with a corrected copy
    of the flights in `records`, which defaults to `source`. Later runs rewrite only the affected
    days. The latest report for each flight is applied, and its `report_id` is stored on the row.
    Reports with an incomplete flight key are quarantined.
    """
    archive = RevisedArchive(
        spark, output or make_scratch_path(spark, "archive"), FLIGHT_DATE_COLUMNS
    )
    initial_df = None if archive.exists() else flight_records(spark, records or source)
    archive.correct(
        read_table(spark, source, REPORTS_TABLE),
        FLIGHT_KEY,
        REPORT_ORDER_COLUMNS,
        initial_df,
    )
    return archive.rows().select(*COLUMNS, "report_id")


def split_archive_by_origin(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the archive partitioned by origin, and return a summary of each partition.

    `PartitionedArchive.read_one` can then read one airport without scanning the others.
    """
    archive = PartitionedArchive(spark, output or make_scratch_path(spark, "by-origin"))
    archive.write(flight_records(spark, source), "origin")
    by_origin = archive.read().groupBy(F.nullif("origin", F.lit("")).alias("origin"))
    return by_origin.agg(
        F.count("*").alias("n"), F.sum("dep_delay").alias("total_dep_delay")
    )
