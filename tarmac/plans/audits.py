"""Data quality checks on the raw files and the archive, to run before relying on an analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import DEFAULT_AIRPORT, DELAY_SAMPLE_FILTER, QUOTED_LAYOUT
from tarmac.operators.counts import count_nulls, reconcile_counts
from tarmac.plans.inputs import flight_records, load_numbered_lines
from tarmac.sources.delimited import BAD

_COUNT_COLUMN_BY_STATUS = {
    "incomplete": "n_incomplete",
    "day_of_week outside": "n_bad_weekday",
    "arr_delay low": "n_too_early",
    "arr_delay high": "n_too_late",
    "kept": "n_kept",
}


def malformed_line_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Count malformed lines by file and error reason, for reporting to the data provider.

    These are the lines that the typed ingest quarantines. `first_line_id` points to an example.
    """
    lines = QUOTED_LAYOUT.classify(load_numbered_lines(spark, source))
    return (
        lines.filter(F.col("status") == BAD)
        .groupBy("file_name", QUOTED_LAYOUT.fault().alias("reason"))
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def archive_count_reconcile(
    spark: SparkSession, source: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Reconcile per-origin counts with the total row count, and count matches for one airport.

    A difference between the exact and substring match counts for `airport` indicates dirty codes.
    """
    records = flight_records(spark, source)
    return reconcile_counts(
        records, "origin", airport, F.col("origin").contains(airport)
    ).select(
        "n_rows",
        F.col("n_keys").alias("n_origins"),
        "grouped_total",
        "reconciled",
        F.col("n_value").alias(f"n_{airport.lower()}"),
        F.col("n_alike").alias(f"n_contains_{airport.lower()}"),
    )


def screen_attrition_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the flights dropped by the regression sample filter, by year and first failed check."""
    classified = flight_records(spark, source).withColumn(
        "verdict", DELAY_SAMPLE_FILTER.verdict()
    )
    counts = [
        F.count_if(F.col("verdict") == status).alias(name)
        for status, name in _COUNT_COLUMN_BY_STATUS.items()
    ]
    return classified.groupBy("year").agg(F.count("*").alias("n_rows"), *counts)


def missing_values_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Count null values per year and column."""
    return count_nulls(flight_records(spark, source), ["year"])
