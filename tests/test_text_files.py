"""Tests for reading and writing text files. All malformed and edge-case lines are synthetic."""

import bz2
import gzip
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tarmac.flights import QUOTED_LAYOUT
from tarmac.plans import (
    archives,
    audits,
    descents,
    extracts,
    fits,
    samples,
    summaries,
    views,
)
from tarmac.runtime import create_local_df
from tarmac.sources.delimited import CsvLayout
from tarmac.sources.named_files import write_named_files
from tarmac.sources.text import read_lines, read_numbered_lines, write_lines
from tests import made_up
from tests.comparing import assert_same_rows, counting_scans, collect_rows, settings
from tests.made_up import HEADER, make_flight, line, make_numbered_lines

SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": 20_000,
    "spark.sql.files.openCostInBytes": 0,
}
LINES_SCHEMA = "line_id long, file_name string, line string"


def list_data_files(directory) -> list:
    return sorted(
        path for path in directory.iterdir() if not path.name.startswith(("_", "."))
    )


def generate_high_entropy_lines(count: int) -> list[str]:
    """Generate lines that compress poorly, so a few thousand span several blocks and splits."""
    rng = random.Random(count)
    return [rng.randbytes(rng.randrange(40)).hex() for _ in range(count)]


@pytest.fixture(scope="module")
def text_folder(sample_tables, tmp_path_factory) -> str:
    """Write the sample lines to text files by file name, compressing every other file."""
    files = {}
    for row in sorted(
        made_up.read_rows(sample_tables, "flight_lines"), key=lambda r: r["line_id"]
    ):
        files.setdefault(row["file_name"], []).append(row["line"])
    suffixes = itertools.cycle([".bz2", ""])
    suffixed_files = {
        name + suffix: lines for (name, lines), suffix in zip(files.items(), suffixes)
    }
    return made_up.write_text_files(tmp_path_factory.mktemp("text"), suffixed_files)


@pytest.fixture(scope="module")
def table_of_text(spark, sample_tables, text_folder, tmp_path_factory) -> str:
    """Write the sample lines to a table, numbered sequentially from each text file's first ID."""
    min_ids_df = (
        read_numbered_lines(spark, text_folder).groupBy("file_name").min("line_id")
    )
    id_counters = {
        name: itertools.count(min_id) for name, min_id in collect_rows(min_ids_df)
    }
    rows = sorted(
        made_up.read_rows(sample_tables, "flight_lines"), key=lambda r: r["line_id"]
    )
    rows = [row | {"line_id": next(id_counters[row["file_name"]])} for row in rows]
    return made_up.write_tables(tmp_path_factory.mktemp("table"), flight_lines=rows)


@pytest.mark.parametrize(
    "job",
    [
        summaries.origin_flight_counts,
        summaries.origin_delay_totals,
        summaries.route_month_median_delays,
        summaries.text_folder_scan,
        extracts.origin_subset_to_text,
        extracts.origin_subset_to_single_file,
        extracts.screened_sample,
        fits.delay_regression_least_squares,
        descents.delay_regression_coordinate_descent,
        views.sql_origin_subset,
        archives.text_to_parquet_archive,
        archives.typed_ingest_with_quarantine,
        archives.strict_file_validation,
        archives.archive_append_new_files,
    ],
)
def test_text_and_table_sources_give_same_result(
    spark, table_of_text, text_folder, job
):
    assert_same_rows(job(spark, text_folder), job(spark, table_of_text))


def test_only_compression_suffix_is_stripped_from_file_names(spark, tmp_path):
    made_up.write_text_files(
        tmp_path, {"a b+c%41.csv.bz2": ["1"], "gz": ["2"], "_marker": ["3"]}
    )
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress(b"4\r\n\r\n5"))
    expected = [
        ("a b+c%41.csv", "1"),
        ("gz", "2"),
        ("d.txt", "4"),
        ("d.txt", ""),
        ("d.txt", "5"),
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_line_ids_are_unique_and_preserve_line_order_across_splits(spark, tmp_path):
    files = {
        "a": generate_high_entropy_lines(3000),
        "c.bz2": generate_high_entropy_lines(50_000),
        "d": [""],
        "e": [""] * 70_000,
    }
    source = made_up.write_text_files(tmp_path, files | {"b": []})
    rows = sorted(collect_rows(read_numbered_lines(spark, source, split_bytes=50_000)))
    assert len({line_id for line_id, _, _ in rows}) == sum(map(len, files.values()))
    for name, lines in files.items():
        assert [
            text
            for _, file_name, text in rows
            if file_name == name.removesuffix(".bz2")
        ] == lines


def test_line_ids_are_independent_of_other_files_and_session_config(spark, tmp_path):
    session = spark.newSession()
    source = made_up.write_text_files(
        tmp_path, {"b": generate_high_entropy_lines(3000)}
    )
    original_conf = session.conf.getAll
    baseline = read_numbered_lines(session, source, split_bytes=50_000)
    assert baseline.sparkSession is session and session.conf.getAll == original_conf
    baseline = collect_rows(baseline)

    made_up.write_text_files(tmp_path, {"a": generate_high_entropy_lines(500)})
    with settings(session, SMALL_SPLIT_CONFIG):
        combined_df = read_numbered_lines(session, source, split_bytes=50_000)
        assert_same_rows(combined_df.filter("file_name = 'b'"), baseline)


def test_sampling_scans_text_files_once(spark, tmp_path):
    source = made_up.write_text_files(
        tmp_path / "delivered", {"a.bz2": [line()] * 2000}
    )
    with counting_scans(spark, "delivered") as scans:
        [estimate] = samples.sampled_share_estimate(spark, source).collect()
    assert len(scans) == 1 and 140 < estimate.n_drawn < 260


def test_missing_lines_table_does_not_fall_back_to_text(spark, tmp_path):
    source = made_up.write_tables(tmp_path, flight_records=[make_flight()])
    with pytest.raises(AnalysisException, match="flight_lines.parquet"):
        summaries.origin_delay_totals(spark, source)


def test_source_can_be_single_file_or_glob(spark, tmp_path):
    made_up.write_text_files(
        tmp_path, {f"{year}.csv": [line()] for year in (1999, 2000, 2001)}
    )
    assert summaries.origin_delay_totals(spark, f"{tmp_path}/1999.csv").first().n == 1
    assert summaries.origin_delay_totals(spark, f"{tmp_path}/20*.csv").first().n == 2


def test_named_files_preserve_line_order_and_are_splittable(spark, tmp_path):
    files = {
        "large.csv": generate_high_entropy_lines(40_000),
        "small.csv": ["", "é", ""],
    }
    rows = [tuple(row.values()) for row in make_numbered_lines(files)]
    random.Random(0).shuffle(rows)
    write_named_files(create_local_df(spark, rows, LINES_SCHEMA), str(tmp_path / "out"))

    output_files = list_data_files(tmp_path / "out")
    assert {
        p.stem: bz2.decompress(p.read_bytes()).decode().splitlines()
        for p in output_files
    } == files
    with settings(spark, SMALL_SPLIT_CONFIG):
        assert_same_rows(
            read_lines(spark, str(tmp_path / "out")), [row[1:] for row in rows]
        )


def test_empty_input_writes_empty_directory(spark, tmp_path):
    write_named_files(create_local_df(spark, [], LINES_SCHEMA), str(tmp_path / "out"))
    assert list_data_files(tmp_path / "out") == []


@pytest.mark.parametrize("compression", [None, "bzip2", "gzip"])
def test_lines_round_trip_unchanged(spark, tmp_path, compression):
    lines = [(text,) for text in ("\ufeffmarked", *made_up.EDGE_CASE_STRINGS)]
    output = str(tmp_path / "out")
    write_lines(create_local_df(spark, lines, "line string"), output, compression)
    assert_same_rows(read_lines(spark, output).select("line"), lines)


def test_subset_export_does_not_overwrite_existing_directory(
    spark, odd_tables, tmp_path
):
    made_up.write_text_files(tmp_path, {"precious": ["keep"]})
    with pytest.raises(FileExistsError):
        extracts.origin_subset_to_text(spark, odd_tables, output=str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


@pytest.mark.parametrize("airport", ["XLM", "nowhere"])
def test_subset_is_written_to_single_file_even_if_empty(
    spark, odd_tables, tmp_path, airport
):
    extracts.origin_subset_to_single_file(
        spark, odd_tables, airport, str(tmp_path / "out")
    )
    [output_file] = list_data_files(tmp_path / "out")
    lines = [row["line"] for row in made_up.read_rows(odd_tables, "flight_lines")]
    expected = [text for text in lines if airport in "".join(text.split(",")[16:17])]
    assert Counter(output_file.read_bytes().decode().split("\n")[:-1]) == Counter(
        expected
    )


@pytest.mark.parametrize("n_files", [1, 24])
def test_rebalancing_distributes_all_lines_evenly(spark, tables, tmp_path, n_files):
    lines = [row["line"] for row in made_up.read_rows(tables, "flight_lines")]
    output = str(tmp_path / "out")
    line_counts = dict(
        collect_rows(extracts.rebalance_text_files(spark, tables, n_files, output))
    )
    assert sorted(line_counts) == list(range(n_files)) and sum(
        line_counts.values()
    ) == len(lines)
    assert max(line_counts.values()) - min(line_counts.values()) <= 3
    assert Counter(
        text for _, text in collect_rows(read_lines(spark, output))
    ) == Counter(lines)


@pytest.mark.parametrize("n_lines", [0, 2])
def test_rebalancing_reports_empty_files(spark, tmp_path, n_lines):
    source = made_up.write_tables(
        tmp_path, flight_lines=make_numbered_lines({"a": [""] * n_lines})
    )
    line_counts = [
        n
        for _, n in collect_rows(
            extracts.rebalance_text_files(spark, source, n_files=5)
        )
    ]
    assert sorted(line_counts) == [0] * (5 - n_lines) + [1] * n_lines


def test_export_includes_headers_and_round_trips(spark, tmp_path):
    records = [
        make_flight(flight_num=n, tail_num=[" T1, spare ", None, "Ö"][n % 3])
        for n in range(30)
    ]
    source = made_up.write_tables(tmp_path, flight_records=records)
    extracts.export_records_as_text(spark, source, str(tmp_path / "out"))
    for path in list_data_files(tmp_path / "out"):
        assert bz2.decompress(path.read_bytes()).decode().startswith(f"{HEADER}\n")
    ingested_df = QUOTED_LAYOUT.parse(read_lines(spark, str(tmp_path / "out")))
    assert_same_rows(ingested_df, [record.values() for record in records])


def parse_expected_row(text: str, quoting: bool) -> tuple | None:
    """Parse a CSV line into a (string, int, string) row, or return `None` if it is malformed."""
    fields, null_values = text.split(","), ["NA"]
    if quoting:
        fields, null_values = re.findall('("[^"]*"|[^,"]*),', f"{text},"), ["NA", ""]
        if ",".join(fields) != text:
            return None
        fields = [field.strip('"') for field in fields]
    if len(fields) != 3:
        return None
    first, number, last = (None if field in null_values else field for field in fields)
    if number is None or re.fullmatch("[+-]?[0-9]{1,9}", number):
        return first, number and int(number), last
    return None


@pytest.mark.parametrize("quoting", [True, False])
def test_csv_parsing_matches_reference_parser(spark, quoting):
    texts = [
        template.format(text)
        for text in made_up.EDGE_CASE_STRINGS[:-1]
        for template in ("{}", '"{}"')
    ]
    field_combinations = [
        *itertools.product(texts, ["1"], texts),
        *itertools.product(["a", '"', ""], made_up.EDGE_CASE_NUMERIC_STRINGS, texts),
        *itertools.product(texts, texts),
    ]
    lines = sorted({",".join(fields) for fields in field_combinations})
    layout = CsvLayout(StructType.fromDDL("a string, b int, c string"), "Year", quoting)
    parsed_df = layout.parse(
        create_local_df(spark, zip(lines), "line string"), keep=["line"]
    )
    expected = [
        (text, *row) for text in lines if (row := parse_expected_row(text, quoting))
    ]
    assert_same_rows(parsed_df, expected)


def test_layout_parses_bigint_and_double_and_rejects_unsupported_types(spark):
    lines = ["id,x", "123456789012,-1.5e3", "1,.5", "1,NaN", "1" * 19 + ",1", "NA,"]
    lines_df = create_local_df(spark, zip(lines), "line string")
    layout = CsvLayout(StructType.fromDDL("id bigint, x double"), "id")
    assert_same_rows(
        layout.parse(lines_df), [(123456789012, -1500.0), (1, 0.5), (None, None)]
    )
    with pytest.raises(ValueError, match="type date"):
        CsvLayout(StructType.fromDDL("day date"), "day").parse(lines_df)


def test_malformed_lines_report_first_failure_reason(spark, tmp_path):
    reason_by_line = {
        line(tail_num='T1"Q'): "stray quote",
        "cut,short": "too few fields",
        line() + ",": "too many fields",
        line(month="x", distance="1.5"): "malformed month",
        line(distance="1234567890"): "malformed distance",
    }
    lines = make_numbered_lines(
        {"a.csv": [*reason_by_line, HEADER, line(tail_num='"T1,spare"')]}
    )
    actual_df = audits.malformed_line_reasons(
        spark, made_up.write_tables(tmp_path, flight_lines=lines)
    )
    expected = [
        ("a.csv", reason, 1, n) for n, reason in enumerate(reason_by_line.values(), 1)
    ]
    assert_same_rows(actual_df, expected)


def test_line_is_rejected_even_if_malformed_column_is_not_selected(spark):
    lines_df = create_local_df(
        spark, zip([line(), line(security_delay="x")]), "line string"
    )
    assert QUOTED_LAYOUT.parse(lines_df).select("year").count() == 1
