"""Tests for incremental processing and restarts of streaming jobs. Malformed lines are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tarmac.plans import (
    archives_sql,
    extracts,
    extracts_sql,
    fits_sql,
    streams,
    streams_sql,
    summaries_sql,
)
from tarmac.runtime import create_local_df
from tarmac.sources.ingest import TableWithQuarantine
from tarmac.sources.text import read_numbered_lines
from tarmac.streaming import ledger
from tarmac.streaming.job import StreamJob
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.interrupting import stopped_before_publishing
from tests.made_up import HEADER, make_noiseless_flights, line, make_report

STREAMING_JOB_CASES = {
    streams.stream_origin_totals: ("flight_lines", summaries_sql.ORIGIN_DELAY_TOTALS),
    streams.stream_origin_subset: ("flight_lines", extracts_sql.ORIGIN_SUBSET),
    streams.stream_ingest_to_parquet: ("flight_lines", archives_sql.TYPED_LINES),
    streams.stream_route_medians: ("flight_records", streams_sql.ROUTE_MEDIANS),
    streams.stream_regression: ("flight_records", fits_sql.FIT_ON_RECORDS),
    streams.stream_score_reports: ("flight_reports", streams_sql.REPORT_SCORES),
    streams.stream_daily_origin_delays: (
        "flight_reports",
        streams_sql.DAILY_ORIGIN_DELAYS,
    ),
}


def delete_last_commit(output: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_JOB_CASES)
def test_result_is_unaffected_by_restarts_batch_size_and_replay(
    spark, odd_tables, tmp_path, job
):
    table, reference_sql = STREAMING_JOB_CASES[job]
    rows = made_up.read_rows(odd_tables, table)
    output = tmp_path / "job"
    models = made_up.read_rows(odd_tables, "delay_models")
    source = made_up.write_tables(tmp_path, delay_models=models, **{table: rows[3::4]})
    made_up.write_tables(tmp_path, **{table: rows[2::4]})
    job(spark, source, str(output), files_per_batch=1)

    delete_last_commit(output)
    for chunk in (rows[1::4], [], rows[0::4]):
        made_up.write_tables(tmp_path, **{table: chunk})
    assert_matches_sql(
        job(spark, source, str(output), files_per_batch=2), odd_tables, reference_sql
    )
    assert_matches_sql(job(spark, source, str(output)), odd_tables, reference_sql)


@pytest.mark.parametrize(
    "job", [streams.stream_route_medians, streams.stream_regression]
)
def test_committed_input_is_not_reread_after_failed_batch(
    spark, odd_tables, tmp_path, job
):
    records = made_up.read_rows(odd_tables, "flight_records")
    output = str(tmp_path / "job")
    source = made_up.write_tables(tmp_path, flight_records=records[:900])
    job(spark, source, output)
    made_up.write_tables(tmp_path, flight_records=records[900:])
    (tmp_path / "flight_records.parquet" / "part-0.parquet").unlink()
    with stopped_before_publishing():
        job(spark, source, output)
    assert_matches_sql(
        job(spark, source, output), odd_tables, STREAMING_JOB_CASES[job][1]
    )


def test_coefficients_are_null_until_solution_is_unique(spark, tmp_path):
    records = make_noiseless_flights()
    output = str(tmp_path / "job")
    source = made_up.write_tables(tmp_path, flight_records=records[:24])
    initial_fit_df = streams.stream_regression(spark, source, output)
    assert collect_rows(initial_fit_df.drop("term")) == [(None, 24)] * 8
    made_up.write_tables(tmp_path, flight_records=records[24:])
    updated_fit_df = streams.stream_regression(spark, source, output)
    assert_same_rows(updated_fit_df.filter("term = 'day_7'"), [("day_7", 1.0, 28)])


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_out_of_window_reports_are_quarantined_intact_exactly_once(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_IDS", max_broadcast)
    invalid_reports = [
        make_report(1, hours=-0.1),
        make_report(2, hours=72),
        make_report(3, day_of_month=32),
    ]
    for reports in (invalid_reports, [*invalid_reports, make_report(4, hours=71.9)]):
        source = made_up.write_tables(tmp_path, flight_reports=reports)
        totals_df = streams.stream_daily_origin_delays(
            spark, source, str(tmp_path / "job")
        )
    assert totals_df.first().n_reports == 1
    quarantine_df = spark.read.parquet(f"{tmp_path}/job/set_aside/v*")
    assert_same_rows(quarantine_df, [row.values() for row in invalid_reports])


def test_text_files_are_ingested_as_they_arrive(spark, tmp_path):
    output = str(tmp_path / "job")
    for name in ("a.csv", "b [1]+%41.csv.bz2"):
        source = made_up.write_text_files(
            tmp_path / "in", {name: [HEADER, line(), "cut,short"]}
        )
        parsed_df = streams.stream_ingest_to_parquet(spark, source, output)
    assert parsed_df.count() == 2
    quarantine_df = TableWithQuarantine(
        spark, StreamJob(spark, output).output
    ).quarantine()
    lines_df = read_numbered_lines(spark, source)
    assert_same_rows(quarantine_df, lines_df.filter("line = 'cut,short'"))
    assert_same_rows(
        parsed_df.select("line_id"),
        lines_df.filter(lines_df.line == line()).select("line_id"),
    )


def test_batch_of_empty_files_adds_no_rows(spark, tmp_path):
    source = made_up.write_text_files(tmp_path / "in", {"empty.csv": []})
    assert streams.stream_ingest_to_parquet(spark, source).count() == 0


def test_byte_order_mark_at_start_of_batch_is_preserved(spark, tmp_path):
    bom_lines = [f"\ufeff{line()}"] * 2
    source = made_up.write_tables(
        tmp_path, flight_lines=made_up.make_numbered_lines({"a.csv": bom_lines})
    )
    assert_same_rows(streams.stream_origin_subset(spark, source), zip(bom_lines))
    assert_same_rows(extracts.origin_subset_to_text(spark, source), zip(bom_lines))


def test_deduplicating_old_id_reads_bounded_number_of_files(
    spark, tmp_path, monkeypatch
):
    file_counts = []
    original_ids_seen = ledger.DeduplicationStore.ids_seen

    def ids_seen_spy(*args):
        seen_ids_df = original_ids_seen(*args)
        file_counts.append(len(seen_ids_df.inputFiles()))
        return seen_ids_df

    monkeypatch.setattr(ledger.DeduplicationStore, "ids_seen", ids_seen_spy)
    store = ledger.DeduplicationStore(spark, str(tmp_path), "id")
    for batch_id in range(12):
        # Two new IDs, plus duplicates of the previous batch's last ID and the very first ID.
        ids = [2 * batch_id, 2 * batch_id + 1, max(2 * batch_id - 1, 0), 0]
        store.append(create_local_df(spark, zip(ids), "id long").coalesce(1), batch_id)
    assert_same_rows(store.rows("id long"), zip(range(24)))
    assert len(file_counts) == 11 and max(file_counts) == 2
    assert len(list((tmp_path / "ids").glob("v*"))) == 3


def test_interval_trigger_publishes_totals_until_stopped(spark, tmp_path):
    source = made_up.write_text_files(tmp_path / "in", {})
    output = str(tmp_path / "job")

    def add_file_and_wait_for_count(expected_count: int) -> None:
        made_up.write_text_files(tmp_path, {"next": [line()]})
        (tmp_path / "next").rename(tmp_path / "in" / f"{expected_count}.csv")
        deadline = time.monotonic() + 120
        while collect_rows(StreamJob(spark, output).latest("n long")) != [
            (expected_count,)
        ]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_origin_totals, spark, source, output, "0.2 seconds"
        )
        try:
            add_file_and_wait_for_count(1)
            add_file_and_wait_for_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result()) == [("SFO", 0, 2, 2)]
