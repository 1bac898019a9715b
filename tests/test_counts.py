"""Tests for per-key counts and row count reconciliation."""

import logging

import pytest
from pyspark.sql import functions as F

from tarmac.operators import counts
from tarmac.operators.counts import (
    CountMismatchError,
    validated_count_by_key,
    lookup_count,
)
from tarmac.plans import audits, summaries
from tarmac.runtime import create_local_df
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import HEADER, make_flight, line, make_numbered_lines


@pytest.fixture
def keys(spark):
    return create_local_df(
        spark, [("a",), ("a",), ("skip",), (None,), ("",)], "key string"
    )


def test_counted_and_skipped_rows_sum_to_total(keys):
    result = validated_count_by_key(keys, ["key"], F.col("key") == "skip")
    assert_same_rows(result.counts, [("a", 2), (None, 1), ("", 1)])
    assert (result.n_rows, result.n_skipped) == (5, 1)
    assert [lookup_count(result.counts, "key", key) for key in ("a", None, "A")] == [
        2,
        1,
        0,
    ]


def test_total_is_reported_when_all_rows_are_skipped(keys):
    result = validated_count_by_key(keys, ["key"], F.hash("key") != 0)
    assert (result.counts.count(), result.n_rows, result.n_skipped) == (0, 5, 5)


def test_dropped_rows_raise_count_mismatch(keys, monkeypatch):
    original_count_by_key = counts.count_by_key
    monkeypatch.setattr(
        counts,
        "count_by_key",
        lambda df, key_columns: original_count_by_key(df.dropna(), key_columns),
    )
    with pytest.raises(
        CountMismatchError, match="3 counted and 1 skipped rows do not add up to 5"
    ):
        validated_count_by_key(keys, ["key"], F.col("key") == "skip")


def test_flight_counts_log_reconciliation_airport_count_and_preview(
    spark, tmp_path, caplog
):
    lines = [HEADER, "short", line(), line(), *(line(origin=code) for code in "ABCDEF")]
    source = made_up.write_tables(
        tmp_path, flight_lines=make_numbered_lines({"a.csv": lines})
    )
    with caplog.at_level(logging.INFO, "tarmac"):
        assert summaries.origin_flight_counts(spark, source).count() == 7
    reconciliation_message, airport_message, *preview_messages = caplog.messages
    assert (
        reconciliation_message
        == "the counts and 2 skipped lines add up to all 10 lines"
    )
    assert airport_message == "2 flights left from SFO"
    assert len(preview_messages) == 5


def test_reconciliation_accepts_custom_airport(spark, tmp_path):
    records = [
        make_flight(origin=origin) for origin in ("QZX", "QZX", "QZX ", "qzx", None)
    ]
    source = made_up.write_tables(tmp_path, flight_records=records)
    audit = audits.archive_count_reconcile(spark, source, "QZX").first()
    assert (audit.n_origins, audit.n_qzx, audit.n_contains_qzx, audit.reconciled) == (
        4,
        2,
        3,
        True,
    )
