"""End-to-end pipelines that ingest raw files into an archive and then analyse it.

Each analysis receives only the archive path, as it would in a later session.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.archives import (
    archive_upsert_reports,
    ingest_new_files,
    text_to_parquet_archive,
)
from tarmac.plans.delays import carrier_year_punctuality
from tarmac.plans.fits import regression_inference
from tarmac.runtime import make_scratch_path
from tarmac.sources.revised_archive import RevisedArchive


def convert_reopen_analyse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert the raw lines to a Parquet archive once, then compute carrier punctuality from it.

    The archive stores missing values as its sentinel, which the analysis reads as null.
    """
    output = output or make_scratch_path(spark, "archive")
    text_to_parquet_archive(spark, source, output)
    return carrier_year_punctuality(spark, output)


def load_correct_and_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest new files into one archive, upsert corrections, and fit the delay model on it.

    `deliveries` lists folders of text files or tables and defaults to `source`. Correction reports
    are read from `source`. The job is idempotent: files and reports may be redelivered or arrive
    out of order, and an interrupted run can simply be retried.
    """
    output = output or make_scratch_path(spark, "archive")
    for delivery_path in deliveries or [source]:
        ingest_new_files(spark, delivery_path, output)
    archive_upsert_reports(spark, source, output)
    return fit_corrected_archive(spark, output)


def fit_corrected_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Run `regression_inference`, adding counts of current flights and of those from a report."""
    flights_df = RevisedArchive(spark, archive).rows()
    counts_df = flights_df.agg(
        F.count("*").alias("n_flights"), F.count("report_id").alias("n_reported")
    )
    count_cols = {
        name: F.lit(n).cast("long") for name, n in counts_df.first().asDict().items()
    }
    return regression_inference(spark, archive).withColumns(count_cols)
