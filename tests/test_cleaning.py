"""Tests for row filtering, null filling and the related job parameters."""

from pyspark.sql import functions as F

from tarmac.flights import DELAY_SAMPLE_FILTER
from tarmac.operators.cleaning import RowFilter, fill_nulls
from tarmac.plans import extracts
from tarmac.runtime import create_local_df
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import HEADER, make_flight, line, make_numbered_lines

EXPECTED_FILTER_OUTCOMES = {
    (1, 0, -29): "kept",
    (7, 100, 719): "kept",
    (1, 100, -30): "arr_delay low",
    (1, 100, 720): "arr_delay high",
    (0, 100, 0): "day_of_week outside",
    (8, 100, 720): "day_of_week outside",
    (8, None, 720): "incomplete",
    (None, 100, 0): "incomplete",
    (1, 100, None): "incomplete",
}


def test_row_filter_reports_first_failure_and_passes_only_valid_rows(spark):
    df = create_local_df(
        spark, EXPECTED_FILTER_OUTCOMES, "day_of_week int, distance int, arr_delay int"
    )
    actual = collect_rows(
        df.select(DELAY_SAMPLE_FILTER.verdict(), DELAY_SAMPLE_FILTER.passes())
    )
    assert actual == [
        (outcome, outcome == "kept") for outcome in EXPECTED_FILTER_OUTCOMES.values()
    ]


def test_screened_sample_accepts_custom_filter(spark, tmp_path):
    lines = [
        HEADER,
        line(dep_delay=5),
        line(dep_delay=10),
        line(dep_delay=5, month="x"),
        "",
    ]
    source = made_up.write_tables(
        tmp_path, flight_lines=make_numbered_lines({"a.csv": lines})
    )
    row_filter = RowFilter(required=["month"], strictly_within={"dep_delay": (0, 10)})
    assert collect_rows(extracts.screened_sample(spark, source, row_filter)) == [
        (2, 10, 5)
    ]


def test_project_fields_accepts_custom_positions(spark, tmp_path):
    source = made_up.write_tables(
        tmp_path, flight_lines=make_numbered_lines({"a": ["a,b,c", "Year", "d"]})
    )
    projected_df = extracts.project_fields(spark, source, {"third": 2, "first": 0})
    assert projected_df.columns == ["line_id", "third", "first"]
    assert_same_rows(projected_df, [(1, "c", "a"), (3, None, "d")])


def test_sentinel_is_configurable(spark, tmp_path):
    source = made_up.write_tables(
        tmp_path,
        flight_lines=make_numbered_lines({"a": ["NA,QNA,NA"]}),
        flight_records=[make_flight()],
    )
    assert extracts.replace_missing_tokens(spark, source, "?").first().line == "?,QNA,?"
    filled_row = extracts.fill_sentinel(spark, source, -1).first()
    assert (filled_row.air_time, filled_row.tail_num, filled_row.origin) == (
        -1,
        "-1",
        "SFO",
    )


def test_fill_replaces_all_nulls_and_is_idempotent(spark, odd_tables):
    filled_df = extracts.fill_sentinel(spark, odd_tables)
    assert filled_df.filter(
        F.exists(F.array(*map(F.isnull, filled_df.columns)), lambda x: x)
    ).isEmpty()
    assert_same_rows(fill_nulls(filled_df), filled_df)
