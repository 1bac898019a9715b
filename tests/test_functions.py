"""Test column expressions against plain Python on generated strings and numbers."""

import datetime
import itertools
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.fields import (
    parse_integer,
    field_contains,
    fields,
    label,
    replace_token,
)
from tarmac.functions.numbers import (
    finite_or_null,
    try_make_date,
    round_to_significant_bits,
    uniform,
)
from tarmac.runtime import create_local_df
from tests.comparing import collect_rows
from tests.made_up import EDGE_CASE_NUMERIC_STRINGS

# All concatenations of up to five of these tokens.
LINES = [
    "".join(tokens)
    for length in range(6)
    for tokens in itertools.product([",", "NA", "é", " ", "\u2028"], repeat=length)
]


def evaluate_columns(spark, values, data_type, *columns) -> list[tuple]:
    return collect_rows(
        create_local_df(spark, [(value,) for value in values], f"x {data_type}").select(
            *columns
        )
    )


@pytest.mark.parametrize("positions", [[0], [1], [4], [3, 0, 2, 1], [7, 2]])
def test_fields_matches_python_split(spark, positions):
    padded = [line.split(",") + [None] * 8 for line in LINES]
    expected = [tuple(parts[position] for position in positions) for parts in padded]
    assert evaluate_columns(spark, LINES, "string", *fields("x", positions)) == expected


@pytest.mark.parametrize("positions", [[], [2, -1]])
def test_fields_rejects_empty_or_negative_positions(spark, positions):
    with pytest.raises(ValueError, match="counting from 0"):
        fields("x", positions)


def test_field_contains_searches_only_given_field(spark):
    actual = evaluate_columns(spark, LINES, "string", field_contains("x", 1, "A "))
    assert [bool(matched) for (matched,) in actual] == [
        "A " in f"{line},".split(",")[1] for line in LINES
    ]


@pytest.mark.parametrize("replacement", ["-9999", "", r"$1\x"])
def test_replace_token_replaces_whole_fields_only(spark, replacement):
    expected = [
        (",".join(replacement if text == "NA" else text for text in line.split(",")),)
        for line in LINES
    ]
    assert (
        evaluate_columns(spark, LINES, "string", replace_token("x", "NA", replacement))
        == expected
    )


def test_replace_token_rejects_replacement_containing_delimiter(spark):
    with pytest.raises(ValueError, match="number of fields"):
        replace_token("x", "NA", "0,0")


def test_parse_integer_accepts_optional_sign_and_up_to_nine_ascii_digits(spark):
    expected = [
        (int(text) if re.fullmatch("[+-]?[0-9]{1,9}", text) else None,)
        for text in EDGE_CASE_NUMERIC_STRINGS
    ]
    assert (
        evaluate_columns(
            spark, EDGE_CASE_NUMERIC_STRINGS, "string", parse_integer(F.col("x"))
        )
        == expected
    )


def test_label_preserves_positions_of_null_and_empty_values(spark):
    df = create_local_df(
        spark, [("Q7", 8, None, "")], "a string, b int, c string, d string"
    )
    assert df.select(label(df.columns)).first()[0] == "Q7-8-NA-"


def test_finite_or_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    actual = evaluate_columns(spark, values, "double", finite_or_null(F.col("x")))
    assert [value for (value,) in actual] == [1.5, -1e308, None, None, None, None]


@settings(max_examples=20, deadline=None, database=None)
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_round_to_significant_bits_is_monotonic(spark, values):
    adjacent_values = [math.nextafter(value, 0) for value in values]
    actual = evaluate_columns(
        spark,
        sorted(values + adjacent_values),
        "double",
        round_to_significant_bits(F.col("x"), 7),
    )
    assert actual == sorted(actual)


def test_try_make_date_matches_python_datetime(spark):
    def date_or_none(*date_parts):
        try:
            return datetime.date(*date_parts)
        except (TypeError, ValueError):
            return None

    years = [None, -(2**31), 0, 1, 1582, 1900, 2000, 2008, 9999, 10000]
    days = [None, -(2**31), 0, 1, 10, 29, 30, 31, 32, 366]
    rows = list(itertools.product(years, [None, 0, 2, 4, 10, 12, 13], days))
    df = create_local_df(spark, rows, "y int, m int, d int")
    actual_df = df.select(try_make_date(F.col("y"), F.col("m"), F.col("d")))
    assert collect_rows(actual_df) == [(date_or_none(*row),) for row in rows]


def test_uniform_distinguishes_keys_by_null_position(spark):
    df = create_local_df(spark, [(1, None), (None, 1), (None, None)], "a int, b int")
    assert len(np.unique(collect_rows(df.select(uniform(["a", "b"], seed=0))))) == 3
