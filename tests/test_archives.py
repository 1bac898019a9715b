"""Tests for archives under repeated, out-of-order and interrupted runs. Bad lines are synthetic."""

import itertools
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac.flights import COLUMNS
from tarmac.plans import (
    archives,
    archives_sql,
    audits,
    delays,
    fits,
    streams,
    views,
    workflows,
)
from tarmac.plans.inputs import flight_records
from tarmac.plans.inputs_sql import CLASSIFIED_LINES
from tarmac.sources.ingest import (
    ConflictingFilesError,
    MalformedLineError,
    TableWithQuarantine,
)
from tarmac.sources.revised_archive import RevisedArchive
from tarmac.sources.split_archive import PARTITION_COLUMN, PartitionedArchive
from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    counting_scans,
    recording_stages,
    collect_rows,
    run_sql,
    count_shuffled_rows,
)
from tests.interrupting import stopped_before_publishing
from tests.made_up import (
    HEADER,
    make_noiseless_flights,
    make_flight,
    line,
    make_numbered_lines,
    make_report,
)

BAD_LINES = (
    f"SELECT line_id, file_name, line FROM {CLASSIFIED_LINES} WHERE status = 'bad'"
)
FILES = {
    "clean.csv": [HEADER, line(arr_delay=3), line(arr_delay=3)],
    "dirty.csv": [
        HEADER,
        line(origin="XSFO", arr_delay=None),
        "cut,short",
        line(month="x"),
    ],
    "bare.csv": [HEADER],
}


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture
def three_files(tmp_path) -> str:
    return made_up.write_tables(
        tmp_path / "source", flight_lines=make_numbered_lines(FILES)
    )


def test_archive_logs_skipped_lines_and_round_trips(
    spark, three_files, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tarmac"):
        written_df = archives.text_to_parquet_archive(
            spark, three_files, str(tmp_path / "out")
        )
    text_bytes = sum(len(row["line"]) + 1 for row in make_numbered_lines(FILES))
    parquet_bytes = sum(
        path.stat().st_size for path in (tmp_path / "out").glob("[!.]*")
    )
    assert caplog.messages == [
        "left out 2 invalid lines and 3 headers",
        f"{text_bytes} bytes as text, {parquet_bytes} as Parquet",
    ]
    assert_same_rows(spark.newSession().read.parquet(str(tmp_path / "out")), written_df)


def test_origin_subset_registers_view_and_prevents_sql_injection(
    spark, three_files, caplog
):
    with caplog.at_level(logging.INFO, "tarmac"):
        views.sql_origin_subset(spark, three_files)
    assert caplog.messages[0] == "2 flights left from SFO; 4 raw lines name it"
    assert caplog.messages[1] == "2 lines were invalid"
    assert spark.sql("SELECT sum(arr_delay) FROM records").first()[0] == 3 + 3 - 9999
    assert views.sql_origin_subset(spark, three_files, "' OR '' = '").count() == 0


def test_bad_lines_are_quarantined_unchanged(spark, odd_tables, tmp_path):
    archives.typed_ingest_with_quarantine(spark, odd_tables, str(tmp_path / "out"))
    table = TableWithQuarantine(spark, str(tmp_path / "out"))
    assert_matches_sql(table.quarantine(), odd_tables, BAD_LINES)


def test_strict_load_writes_no_rows_from_rejected_file(spark, three_files, tmp_path):
    archives.strict_file_validation(spark, three_files, str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out")).select(
        "line_id", "file_name", "arr_delay"
    )
    assert_same_rows(stored_df, [(2, "clean.csv", 3), (3, "clean.csv", 3)])


def test_fail_on_bad_aborts_entire_load(spark, three_files, tmp_path):
    with pytest.raises(MalformedLineError, match="line 6 in dirty.csv"):
        archives.strict_file_validation(
            spark, three_files, str(tmp_path / "out"), fail_on_bad=True
        )
    assert not (tmp_path / "out").exists()


def test_files_are_ingested_exactly_once_despite_interruption(
    spark, odd_tables, tmp_path
):
    lines_df = spark.read.parquet(f"{odd_tables}/flight_lines.parquet")
    archive = archives.open_flight_archive(spark, str(tmp_path))
    first_load_df = archive.append(
        lines_df.filter(F.col("file_name").isin("1987.csv", "headers.csv"))
    )
    assert {row.file_name for row in first_load_df.collect()} == {
        "1987.csv",
        "headers.csv",
    }
    mtimes_before = get_parquet_mtimes(tmp_path)

    with stopped_before_publishing():
        archive.append(lines_df)
    assert archive.files().count() == 2
    archive.append(lines_df)
    assert archive.append(lines_df).count() == 0

    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    summary_df = archives.summarise_archive(archive)
    assert_matches_sql(summary_df, odd_tables, archives_sql.ARCHIVE_CONTENTS)
    assert_matches_sql(archive.files(), odd_tables, archives_sql.FILE_VALIDATION)
    assert_matches_sql(archive.quarantine(), odd_tables, BAD_LINES)


def test_bad_lines_are_logged_only_on_first_load(spark, three_files, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tarmac"):
        for _ in range(2):
            archives.archive_append_new_files(
                spark, three_files, str(tmp_path / "archive")
            )
    assert caplog.messages == [
        "dirty.csv has 2 bad lines, of which line 6 is the first"
    ]


def test_already_ingested_file_is_skipped_without_reading(spark, tmp_path):
    output = str(tmp_path / "archive")
    first_source = made_up.write_text_files(
        tmp_path / "monday", {"a[1].csv": FILES["clean.csv"]}
    )
    archives.archive_append_new_files(spark, first_source, output)
    duplicate_files = dict.fromkeys(["b.csv", "b.csv.bz2"], FILES["dirty.csv"])
    second_source = made_up.write_text_files(tmp_path / "tuesday", duplicate_files)
    (tmp_path / "tuesday" / "a[1].csv.gz").write_bytes(b"cannot be decompressed")
    for _ in range(2):
        summary_df = archives.archive_append_new_files(spark, second_source, output)
        assert_same_rows(
            summary_df, [("a[1].csv", 2008, 2, 6), ("b.csv", 2008, 1, None)]
        )


@pytest.mark.parametrize("other", [[line(arr_delay=n) for n in range(100)], []])
def test_conflicting_files_with_same_name_are_rejected(spark, tmp_path, other):
    source = made_up.write_text_files(
        tmp_path / "in", {"b.csv": [line()], "b.csv.bz2": other}
    )
    with pytest.raises(ConflictingFilesError, match="b.csv and b.csv.bz2"):
        archives.archive_append_new_files(spark, source, str(tmp_path / "archive"))
    assert not get_parquet_mtimes(tmp_path)


def test_line_ids_are_unique_across_loads(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        source = made_up.write_text_files(tmp_path / name, {name: [line()] * 3})
        archive = archives.ingest_new_files(spark, source, str(tmp_path / "archive"))
    assert len(set(collect_rows(archive.rows().select("line_id")))) == 6


def test_validation_scans_input_twice(spark, tmp_path):
    source = made_up.write_text_files(tmp_path / "delivered", FILES)
    with counting_scans(spark, "delivered") as scans:
        archives.strict_file_validation(spark, source).collect()
    assert len(scans) == 2


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0)])
def test_upsert_is_idempotent_and_order_independent(spark, odd_tables, tmp_path, order):
    records = made_up.read_rows(odd_tables, "flight_records")
    reports = made_up.read_rows(odd_tables, "flight_reports")
    for step, part in enumerate(order):
        source = made_up.write_tables(
            tmp_path / str(step),
            flight_records=records,
            flight_reports=reports[part::3],
        )
        revised_df = archives.archive_upsert_reports(
            spark, source, str(tmp_path / "archive")
        )
    assert_matches_sql(revised_df, odd_tables, archives_sql.REVISED_ARCHIVE)


def test_upsert_is_atomic_and_rewrites_only_affected_days(spark, tmp_path):
    def count_written_rows(version_suffix: str) -> int:
        files = (tmp_path / "archive").glob(f"v*{version_suffix}/rows/*/*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in files)

    output = str(tmp_path / "archive")
    other_day_records = [
        make_flight(year=1987),
        make_flight(day_of_month=7),
        make_flight(year=None),
    ]
    records = [
        make_flight(),
        make_flight(),
        make_flight(flight_num=2),
        *other_day_records,
    ]
    first_report = make_report(9, day_of_month=7, arr_delay=4)
    source = made_up.write_tables(
        tmp_path, flight_records=records, flight_reports=[first_report]
    )
    rows_before = collect_rows(archives.archive_upsert_reports(spark, source, output))
    assert count_written_rows("") == len(rows_before) == 6

    reports = [
        make_report(1, hours=2, arr_delay=7),
        make_report(2, hours=1),
        *[make_report(3, dest=None)] * 2,
    ]
    source = made_up.write_tables(tmp_path / "later", flight_reports=reports)
    with stopped_before_publishing():
        archives.archive_upsert_reports(spark, source, output)
    archive = RevisedArchive(spark, output)
    assert_same_rows(archive.rows().drop("received_at"), rows_before)

    revised_df = archives.archive_upsert_reports(spark, source, output)
    expected = [
        (1987, 0, None),
        (2008, 7, 1),
        (2008, 0, None),
        (2008, 4, 9),
        (None, 0, None),
    ]
    assert_same_rows(revised_df.select("year", "arr_delay", "report_id"), expected)
    assert collect_rows(archive.set_aside().select("report_id")) == [(3,)]
    assert count_written_rows("1") == 2


@pytest.mark.parametrize(
    ("job", "delays_kept"),
    [
        (archives.text_to_parquet_archive, [3, 3, None, None]),
        (archives.typed_ingest_with_quarantine, [3, 3, None, -9999]),
        (archives.strict_file_validation, [3, 3, -9999]),
        (archives.archive_append_new_files, [3, 3, None, -9999]),
        (streams.stream_ingest_to_parquet, [3, 3, None, -9999]),
    ],
)
def test_ingest_output_is_readable_as_flight_records(spark, tmp_path, job, delays_kept):
    files = FILES | {"odd.csv.bz2": [line(arr_delay=-9999)]}
    output = str(tmp_path / "out" / "flight_records.parquet")
    job(spark, made_up.write_text_files(tmp_path / "in", files), output)
    for source in (output, str(tmp_path / "out")):
        flights_df = flight_records(spark.newSession(), source)
        assert tuple(flights_df.columns) == COLUMNS
        assert_same_rows(
            flights_df.select("arr_delay", "tail_num"), [(d, None) for d in delays_kept]
        )


@pytest.mark.parametrize(
    "job", [archives.split_archive_by_origin, archives.archive_upsert_reports]
)
def test_rerunning_archive_job_does_not_duplicate_rows(spark, tmp_path, job):
    records = [make_flight(arr_delay=-9999, origin="QZX"), make_flight()]
    source = made_up.write_tables(
        tmp_path, flight_records=records, flight_reports=[make_report(1)]
    )
    for _ in range(2):
        job(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        flight_records(spark, str(tmp_path / "out")), [r.values() for r in records]
    )
    assert (
        audits.archive_count_reconcile(spark, str(tmp_path / "out")).first().n_rows == 2
    )


def test_ingest_upsert_and_analysis_end_to_end(spark, tmp_path):
    flights = [
        record | {"flight_num": n} for n, record in enumerate(make_noiseless_flights())
    ]
    # Each load has one flight with an incorrect delay. The last flight arrives only as a report.
    bad_delays = {0: {"arr_delay": 300}, 20: {"arr_delay": None}}
    lines = [
        line(**record | bad_delays.get(n, {})) for n, record in enumerate(flights[:-1])
    ]
    first_source = made_up.write_text_files(
        tmp_path / "a", {"a.csv.bz2": [HEADER, *lines[:14], "cut"]}
    )
    second_source = made_up.write_text_files(tmp_path / "b", {"b.csv.bz2": lines[14:]})
    reports = [make_report(n, **flights[n]) for n in (0, 20, 27)] + [
        make_report(99, origin=None)
    ]
    source = made_up.write_tables(tmp_path, flight_reports=reports)
    output = str(tmp_path / "out")

    archives.archive_append_new_files(spark, first_source, output)
    archives.archive_upsert_reports(spark, source, output)
    archives.archive_append_new_files(spark, second_source, output)

    new_session = spark.newSession()
    expected_mean = 5 + 2 * 1.25 + (-1 + 0 + 2 + 3 - 3 + 1) / 7
    punctuality_df = delays.carrier_year_punctuality(new_session, output)
    assert_same_rows(punctuality_df, [("Q7", 2008, 28, 28, expected_mean, 0.0, 0.0)])
    fit = fits.regression_inference(new_session, output).collect()
    assert [term.coef for term in fit] == pytest.approx(
        [5, 2, -1, 0, 2, 3, -3, 1], abs=1e-12
    )

    refit = workflows.load_correct_and_fit(
        new_session, source, output, [second_source, first_source]
    ).collect()
    assert refit == [(*term, 28, 3) for term in fit]


def test_read_one_prunes_partitions_and_keeps_all_columns(spark, odd_tables, tmp_path):
    for _ in range(2):
        summary_df = archives.split_archive_by_origin(spark, odd_tables, str(tmp_path))
    assert_same_rows(summary_df, run_sql(odd_tables, archives_sql.ORIGIN_SUBFOLDERS))

    records = made_up.read_rows(odd_tables, "flight_records")
    archive = PartitionedArchive(spark, str(tmp_path))
    partition_dirs = []
    for origin in ["SFO", "sfo", "SFO ", "a/b", "T" * 3000, None, "nowhere"]:
        origin_df = archive.read_one(origin)
        assert_same_rows(
            origin_df, [r.values() for r in records if (r["origin"] or None) == origin]
        )
        partition_dirs.append(
            {Path(name).parent.name.lower() for name in origin_df.inputFiles()}
        )
    assert all(len(names) <= 1 for names in partition_dirs)
    assert not any(
        first & second for first, second in itertools.combinations(partition_dirs, 2)
    )


def test_large_partitions_are_written_without_shuffle_or_sort(spark, tmp_path):
    hot_origins = [None, "", "sfo", *(f"L{n}" for n in range(13))]
    rare_origins = [f"S{n}" for n in range(10)]
    records = [make_flight(origin=origin) for origin in hot_origins * 50 + rare_origins]
    for _ in range(3):
        source = made_up.write_tables(tmp_path, flight_records=records)
    archive = PartitionedArchive(spark, str(tmp_path / "out"))
    conf_before = spark.conf.getAll
    with recording_stages(spark) as stages:
        archive.write(flight_records(spark, source), "origin")

    assert count_shuffled_rows(stages) < 3 * len(records) / 10
    (direct_write_stage,) = [
        stage for stage in stages if stage.inputRecords() and stage.outputRecords()
    ]
    assert (
        direct_write_stage.outputRecords(),
        direct_write_stage.peakExecutionMemory(),
    ) == (3 * 50 * len(hot_origins), 0)
    assert len(archive.read_one("S0").inputFiles()) == 1
    assert_same_rows(
        archive.read().drop(PARTITION_COLUMN), [r.values() for r in 3 * records]
    )
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    "origins",
    [
        [],
        [None, None, ""],
        ["SFO"] * 300 + [None, ""],
        [None] * 300 + ["", "SFO"],
        [f"L{n}" for n in range(20)] * 2,
        [f"S{n}" for n in range(101)],
    ],
    ids=[
        "no rows",
        "no origins",
        "rare null",
        "frequent null",
        "many large",
        "none large",
    ],
)
def test_partitioning_preserves_all_rows_regardless_of_skew(spark, tmp_path, origins):
    records = [make_flight(origin=origin) for origin in origins]
    source = made_up.write_tables(tmp_path, flight_records=records)
    output = str(tmp_path / "out")
    summary_df = archives.split_archive_by_origin(spark, source, output)
    assert_same_rows(summary_df, run_sql(source, archives_sql.ORIGIN_SUBFOLDERS))
    assert_same_rows(flight_records(spark, output), [r.values() for r in records])
