"""Ingestion of raw lines (`line_id`, `file_name`, `line`) into typed Parquet tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators.joins import join_lookup
from tarmac.runtime import checkpoint, collect_bounded, create_local_df
from tarmac.sources.delimited import BAD, GOOD, CsvLayout
from tarmac.sources.folders import (
    Folder,
    read_parquet,
    read_schema,
    write_parquet,
    write_schema,
)
from tarmac.sources.revised_archive import RevisedArchive
from tarmac.sources.text import (
    compute_content_digests,
    read_numbered_lines,
    strip_compression_suffix,
)

log = logging.getLogger(__name__)

_LINES_SCHEMA = "line_id long, file_name string, line string"
_QUARANTINE_MARKER_FILE = "_triaged"
_FILE_REPORT_SCHEMA = "file_name string, n_good long, n_bad long, first_bad_line_id long, accepted boolean"


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


class ConflictingFilesError(ValueError):
    """Raised when input files share a name, ignoring compression suffix, but differ in content."""


def parse_with_quarantine(
    lines: DataFrame, layout: CsvLayout, keep_headers: bool = False
) -> DataFrame:
    """Parse valid lines and keep the rest raw, in one DataFrame to be partitioned by `status`.

    Writing the result populates the archive and the quarantine in a single pass and commit.
    """
    classified_df = layout.classify(
        lines if keep_headers else lines.filter(~layout.is_header())
    )
    parsed_df = layout.typed(
        classified_df, keep=["line_id", "file_name", "line", "status"]
    )
    return parsed_df.withColumn("line", F.when(F.col("status") != GOOD, F.col("line")))


class TableWithQuarantine:
    """The stored output of `parse_with_quarantine`: a typed table and its quarantined lines."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return (self._folder / _QUARANTINE_MARKER_FILE).exists()

    def create(self, layout: CsvLayout, lines: DataFrame | None = None) -> None:
        """Atomically create the table, either from raw `lines` or empty for `add_batch`."""
        with self._folder.publishing() as staging_path:
            if lines is not None:
                parse_with_quarantine(lines, layout).write.parquet(
                    staging_path, partitionBy="status"
                )
            staging_folder = Folder(self._folder.spark, staging_path)
            write_schema(
                staging_folder, _build_parsed_schema(layout).add("status", "string")
            )
            staging_folder.write_note(_QUARANTINE_MARKER_FILE, "")

    def add_batch(self, layout: CsvLayout, lines: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if `batch_id` was already written."""
        if not (batch_folder := self._folder / f"batch={batch_id}").exists():
            with batch_folder.publishing() as staging_path:
                parse_with_quarantine(lines, layout).write.parquet(
                    staging_path, partitionBy="status"
                )

    def rows(self) -> DataFrame:
        """Return `line_id` and the typed columns of the valid lines."""
        return self._read(GOOD).drop("file_name", "line", "status", "batch")

    def quarantine(self) -> DataFrame:
        """Return the raw malformed lines."""
        return self._read(BAD).select("line_id", "file_name", "line")

    def _read(self, status: str) -> DataFrame:
        reader = self._folder.spark.read.schema(read_schema(self._folder))
        return reader.parquet(self._folder.path).filter(F.col("status") == status)


def build_file_report(classified_df: DataFrame) -> DataFrame:
    """Report each file's valid and malformed line counts and its first malformed line.

    A file is `accepted` if it has no malformed lines.
    """
    is_malformed = F.col("status") == BAD
    return classified_df.groupBy("file_name").agg(
        F.count_if(F.col("status") == GOOD).alias("n_good"),
        F.count_if(is_malformed).alias("n_bad"),
        F.min(F.when(is_malformed, F.col("line_id"))).alias("first_bad_line_id"),
        (F.count_if(is_malformed) == 0).alias("accepted"),
    )


def load_clean_files(
    lines: DataFrame, layout: CsvLayout, path: str, fail_on_malformed: bool = False
) -> DataFrame:
    """Write the parsed rows of files with no malformed lines and return the file report.

    With `fail_on_malformed`, any malformed line raises an error before anything is written.
    """
    report_df = checkpoint(build_file_report(layout.classify(lines)))
    rejected_files = report_df.filter(~F.col("accepted"))
    if fail_on_malformed and (
        first_rejected := rejected_files.orderBy("first_bad_line_id").first()
    ):
        raise MalformedLineError(
            f"line {first_rejected.first_bad_line_id} in {first_rejected.file_name} does not fit the schema"
        )
    accepted_lines = join_lookup(
        lines, rejected_files.select("file_name"), ["file_name"], "left_anti"
    )
    # Every line of an accepted file has already been validated.
    valid_df = accepted_lines.filter(~layout.is_header()).withColumn(
        "status", F.lit(GOOD)
    )
    write_parquet(layout.typed(valid_df, keep=["line_id", "file_name"]), path)
    return report_df


class FileArchive:
    """A typed archive that ingests each file exactly once, even if it is redelivered.

    Each load commits its rows and file manifest atomically as one version, so an interrupted load
    commits neither, and earlier loads are never rewritten. The folder is a `RevisedArchive`
    organized by `date_columns`, so corrections can be applied between loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: CsvLayout,
        date_columns: Sequence[str],
    ):
        self._spark = spark
        self._layout = layout
        self._archive = RevisedArchive(spark, path, date_columns)
        self._folder = self._archive.versions.folder

    def append(self, lines: DataFrame) -> DataFrame:
        """Load the files in `lines` that have not been ingested and return their file report."""
        if self._archive.exists():
            lines = join_lookup(
                lines, self.files().select("file_name"), ["file_name"], "left_anti"
            )
            if lines.isEmpty():
                return read_parquet(self._spark, [], _FILE_REPORT_SCHEMA)
        # Keep headers so that header-only files are still recorded.
        parsed_df = parse_with_quarantine(lines, self._layout, keep_headers=True)
        with self._archive.adding(parsed_df) as staging_path:
            staged_df = self._spark.read.schema(parsed_df.schema).parquet(
                f"{staging_path}/rows"
            )
            build_file_report(staged_df).write.parquet(f"{staging_path}/files")
        return self._spark.read.parquet(f"{self._archive.versions.paths()[-1]}/files")

    def append_folder(self, path: str) -> DataFrame:
        """Like `append`, for a folder of text files. Previously ingested files are not opened.

        `a.csv` and `a.csv.bz2` count as the same file. If both are present and their lines differ,
        nothing is loaded.
        """
        folder = Folder(self._spark, path)
        if not folder.exists():
            raise FileNotFoundError(f"{folder.path} does not exist")
        names = folder.names()
        listing_df = create_local_df(self._spark, zip(names), "name string")
        new_files_df = (
            listing_df.groupBy(
                strip_compression_suffix(F.col("name")).alias("file_name")
            )
            .agg(F.sort_array(F.collect_list("name")).alias("forms"))
            .join(self.files(), "file_name", "left_anti")
        )
        file_groups = collect_bounded(new_files_df, len(names), "new files")[
            "forms"
        ].to_pylist()
        if num_skipped := len(names) - sum(map(len, file_groups)):
            log.info("skipped %d files whose names are in the archive", num_skipped)
        if duplicates := [
            name for group in file_groups if len(group) > 1 for name in group
        ]:
            _validate_no_file_conflicts(
                new_files_df,
                compute_content_digests(self._spark, folder.patterns(duplicates)),
            )
        if not file_groups:
            return self.append(read_parquet(self._spark, [], _LINES_SCHEMA))
        return self.append(
            read_numbered_lines(
                self._spark, folder.patterns([group[0] for group in file_groups])
            )
        )

    def files(self) -> DataFrame:
        """Return the file report for all files ingested so far."""
        return read_parquet(
            self._spark, self._folder.find("v*/files"), _FILE_REPORT_SCHEMA
        )

    def rows(self) -> DataFrame:
        """Return `line_id`, `file_name` and the typed columns of all valid lines, as ingested."""
        return self._read(GOOD).drop("line")

    def quarantine(self) -> DataFrame:
        """Return the raw malformed lines."""
        return self._read(BAD).select("line_id", "file_name", "line")

    def _read(self, status: str) -> DataFrame:
        partition = f"rows/status={status}"
        ingested_paths = {
            path.removesuffix("files") + partition
            for path in self._folder.find("v*/files")
        }
        paths = [
            path
            for path in self._folder.find(f"v*/{partition}")
            if path in ingested_paths
        ]
        return read_parquet(self._spark, paths, _build_parsed_schema(self._layout))


def _validate_no_file_conflicts(files_df: DataFrame, digests_df: DataFrame) -> None:
    """Raise unless all compression variants (`forms`) of each file have the same digest."""
    digest_counts = (
        digests_df.groupBy("file_name", "digest").count().join(files_df, "file_name")
    )
    if conflict := digest_counts.filter(F.col("count") < F.size("forms")).first():
        raise ConflictingFilesError(
            f"{' and '.join(conflict.forms)} hold different lines"
        )


def _build_parsed_schema(layout: CsvLayout) -> StructType:
    return StructType([*StructType.fromDDL(_LINES_SCHEMA), *layout.schema])
