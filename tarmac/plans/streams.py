"""Structured Streaming jobs that update their results incrementally as files arrive.

Each job stores its checkpoint and result in `output` and resumes from there on restart. Without a
trigger `interval`, it processes the available data and returns the result; with one, such as
`"1 minute"`, it runs until stopped. `files_per_batch` limits the size of each micro-batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    DEFAULT_AIRPORT,
    DELAY_MODEL,
    DELAY_SAMPLE_FILTER,
    QUOTED_LAYOUT,
    ROUTE_MONTH_KEY,
)
from tarmac.functions.numbers import try_make_date
from tarmac.operators.groups import sort_aggregate
from tarmac.plans.extracts import departures
from tarmac.plans.fits import FIT_SCHEMA
from tarmac.plans.inputs import (
    DEFAULT_MODEL,
    RECORDS_TABLE,
    REPORTS_TABLE,
    stream_raw_lines,
    stream_numbered_lines,
    parse_line_fields,
    load_coefficients,
)
from tarmac.plans.summaries import delay_totals
from tarmac.regression.least_squares import nan_to_none, solve_batched
from tarmac.regression.products import aggregate_cell_sums, products_from_cells
from tarmac.regression.scoring import score
from tarmac.runtime import create_local_df, run_concurrently, make_scratch_path
from tarmac.sources.folders import Folder
from tarmac.sources.ingest import TableWithQuarantine
from tarmac.sources.tables import stream_table
from tarmac.sources.text import read_lines, write_lines
from tarmac.streaming.job import StreamJob
from tarmac.streaming.ledger import DeduplicationStore
from tarmac.streaming.sinks import RunningSums, publish_aggregate, publish_upserts

# A report is counted only if received within this many days of the start of its flight date.
REPORTING_DAYS = 3

_DAILY_SCHEMA = "flight_date date, origin string, n_reports long, n_observed long, total_dep_delay long"


def stream_origin_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each origin's flight count and total departure delay as raw lines arrive."""
    job = StreamJob(
        spark, output or make_scratch_path(spark, "origin-totals"), interval
    )
    lines = stream_raw_lines(spark, source, files_per_batch)
    totals = delay_totals(parse_line_fields(lines, ["origin"], integers=["dep_delay"]))
    job.run(publish_upserts(totals, job, ["origin"]))
    return job.latest(totals.schema)


def stream_origin_subset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    airport: str = DEFAULT_AIRPORT,
) -> DataFrame:
    """Append one airport's departures to a text folder with exactly-once semantics.

    Each micro-batch is committed atomically to a `batch=<number>` subfolder.
    """
    job = StreamJob(spark, output or make_scratch_path(spark, "departures"), interval)
    folder = Folder(spark, job.output)
    folder.create()

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        if not (batch_folder := folder / f"batch={batch_id}").exists():
            write_lines(lines, batch_folder.path)

    job.run_batches(
        departures(stream_raw_lines(spark, source, files_per_batch), airport),
        write_batch,
    )
    return read_lines(spark, job.output).select("line")


def stream_ingest_to_parquet(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest incoming raw lines into a typed Parquet archive, quarantining malformed lines."""
    job = StreamJob(spark, output or make_scratch_path(spark, "ingest"), interval)
    table = TableWithQuarantine(spark, job.output)
    if not table.exists():
        table.create(QUOTED_LAYOUT)
    stream, to_lines = stream_numbered_lines(spark, source, files_per_batch)
    job.run_batches(
        stream,
        lambda batch, batch_id: table.add_batch(
            QUOTED_LAYOUT, to_lines(batch), batch_id
        ),
    )
    return table.rows()


def stream_route_medians(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the exact median delays per carrier, month and route as flight records arrive.

    A route's state is a frequency count of delays, so it grows with distinct values, not flights.
    Each task partially aggregates its rows, and a micro-batch updates only the routes it contains.
    """
    job = StreamJob(
        spark, output or make_scratch_path(spark, "route-medians"), interval
    )
    medians = sort_aggregate(
        stream_table(spark, source, RECORDS_TABLE, files_per_batch),
        ROUTE_MONTH_KEY,
        n=F.count("*"),
        median_arr=F.median("arr_delay"),
        median_dep=F.median("dep_delay"),
    )
    job.run(publish_upserts(medians, job, ROUTE_MONTH_KEY))
    return job.latest(medians.schema)


def stream_regression(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the least-squares delay model incrementally as flight records arrive.

    The state is six sums per weekday. Coefficients are null until the solution is unique.
    """
    job = StreamJob(spark, output or make_scratch_path(spark, "delay-model"), interval)

    def fit_model(cell_sums: DataFrame) -> DataFrame:
        products = products_from_cells(cell_sums, DELAY_MODEL)
        terms = zip(products.names, nan_to_none(solve_batched(products)))
        return create_local_df(
            spark, [(*term, products.n) for term in terms], FIT_SCHEMA
        )

    sample = DELAY_SAMPLE_FILTER.apply(
        stream_table(spark, source, RECORDS_TABLE, files_per_batch)
    )
    job.run(
        publish_aggregate(
            aggregate_cell_sums(sample, DELAY_MODEL), job, finish=fit_model
        )
    )
    return job.latest(FIT_SCHEMA)


def stream_score_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score reports with a stored model, deduplicating by `report_id` with no lateness limit."""
    job = StreamJob(spark, output or make_scratch_path(spark, "scores"), interval)
    reports = stream_table(spark, source, REPORTS_TABLE, files_per_batch)
    scored = score(reports, DELAY_MODEL, load_coefficients(spark, source, model_name))
    scores = scored.select("report_id", "fitted", "residual")
    dedup_store = DeduplicationStore(spark, job.output, "report_id")
    job.run_batches(scores, dedup_store.append)
    return dedup_store.rows(scores.schema)


def stream_daily_origin_delays(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sum departure delays per flight date and origin, deduplicating reports by `report_id`.

    Reports with an invalid date or outside the reporting window are quarantined unchanged in the
    `set_aside` folder. This depends only on the report's own fields, never on processing time.
    """
    job = StreamJob(spark, output or make_scratch_path(spark, "daily-delays"), interval)
    accepted_store = DeduplicationStore(spark, f"{job.folder}/counted", "report_id")
    quarantine_store = DeduplicationStore(spark, f"{job.folder}/set_aside", "report_id")
    totals = RunningSums(job, ["flight_date", "origin"])
    flight_date = try_make_date(F.col("year"), F.col("month"), F.col("day_of_month"))
    in_window = _is_within_reporting_window(flight_date)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        def update_totals() -> None:
            columns = [
                "report_id",
                flight_date.alias("flight_date"),
                "origin",
                "dep_delay",
            ]
            new_reports = accepted_store.append(
                reports.filter(in_window).select(*columns), batch_id
            )
            totals.add(_aggregate_daily_totals(new_reports), batch_id)

        run_concurrently(
            spark,
            update_totals,
            lambda: quarantine_store.append(reports.filter(~in_window), batch_id),
        )

    job.run_batches(
        stream_table(spark, source, REPORTS_TABLE, files_per_batch), process_batch
    )
    return job.latest(_DAILY_SCHEMA)


def _is_within_reporting_window(flight_date: Column) -> Column:
    lag_days = F.datediff(F.col("received_at").cast("date"), flight_date)
    return lag_days.between(0, REPORTING_DAYS - 1).eqNullSafe(True)


def _aggregate_daily_totals(reports: DataFrame) -> DataFrame:
    return reports.groupBy("flight_date", "origin").agg(
        F.count("*").alias("n_reports"),
        F.count("dep_delay").alias("n_observed"),
        F.sum("dep_delay").alias("total_dep_delay"),
    )
