"""Test streaks of knock-on delays, especially across year boundaries."""

import random

import pytest

from tarmac.operators.streaks import with_streaks
from tarmac.plans import delays, delays_sql
from tarmac.runtime import create_local_df
from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    recording_stages,
    collect_rows,
    count_shuffled_rows,
)
from tests.made_up import make_flight


def test_streaks_span_multiple_periods(spark):
    rng = random.Random(3)
    data, expected = [], []
    for key, probability in [("a", 0.5), ("b", 0.95), (None, 1.0)]:
        period, streak = 0, -1
        for step in range(150):
            period += rng.random() < 0.4
            continues_streak = rng.random() < probability or rng.choice([False, None])
            streak = streak + 1 if continues_streak else 0
            data.append((key, period, step, continues_streak))
            expected.append((key, step, step - 1 if step else None, streak))
    data = create_local_df(
        spark, data, "key string, period int, step int, goes_on boolean"
    )
    actual_df = with_streaks(
        data,
        ["key"],
        "period",
        ["step"],
        lambda prev, curr: curr.goes_on & (prev.step >= 0),
    )
    assert_same_rows(
        actual_df.selectExpr("key", "step", "previous.step AS before", "streak"),
        expected,
    )


def test_delay_propagates_across_year_boundary(spark, tmp_path):
    late_flight = {"tail_num": "T1", "dep_delay": 20, "arr_delay": 30}
    dec_31 = {"year": 2007, "month": 12, "day_of_month": 31, **late_flight}
    jan_1 = {"year": 2008, "month": 1, "day_of_month": 1, **late_flight}
    records = [
        make_flight(**dec_31, crs_dep_time=2230),
        make_flight(**dec_31 | {"arr_delay": 45}, crs_dep_time=2230),
        make_flight(**dec_31, crs_dep_time=2400),
        make_flight(**jan_1, crs_dep_time=0),
        make_flight(**jan_1, crs_dep_time=1275),
        make_flight(**jan_1, crs_dep_time=2400),
    ]
    source = made_up.write_tables(tmp_path, flight_records=records)
    legs = [
        leg[-3:]
        for leg in sorted(collect_rows(delays.aircraft_knock_on_delays(spark, source)))
    ]
    assert legs == [(None, None, 0), (45, 90, 1), (30, 0, 2), (30, 1440, 0)]


@pytest.mark.parametrize(
    "copies", [0, 30_000], ids=["even", "one leg reported very often"]
)
def test_legs_are_shuffled_once(spark, tmp_path, copies):
    n_aircraft, n_legs = 2000, 60_000
    legs_df = spark.range(n_legs + copies).selectExpr(
        "id", f"IF(id < {n_legs}, id, 0) AS leg"
    )
    legs_df.selectExpr(
        f"concat('T', leg % {n_aircraft}) AS tail_num",
        *(
            "2008 AS year",
            "1 AS month",
            f"int(1 + leg DIV {n_aircraft}) AS day_of_month",
        ),
        *(
            "900 AS crs_dep_time",
            "int(id % 41) AS dep_delay",
            "int(id % 43) AS arr_delay",
        ),
    ).write.parquet(str(tmp_path / "flight_records.parquet"))
    with recording_stages(spark) as stages:
        actual = delays.aircraft_knock_on_delays(spark, str(tmp_path)).toArrow()
    assert count_shuffled_rows(stages) < 1.25 * n_legs
    assert_matches_sql(actual, str(tmp_path), delays_sql.KNOCK_ON_DELAYS)


def test_legs_are_deduplicated_using_max_delays_of_valid_records(spark, tmp_path):
    leg = {"tail_num": "T1", "crs_dep_time": 900}
    invalid_overrides = [
        {"tail_num": None},
        {"tail_num": ""},
        {"year": None},
        {"dep_delay": None},
    ]
    invalid_records = [
        make_flight(**leg | override, arr_delay=99) for override in invalid_overrides
    ]
    source = made_up.write_tables(tmp_path, flight_records=invalid_records)
    assert collect_rows(delays.aircraft_knock_on_delays(spark, source)) == []

    reported_delays = [(20, None), (5, 30), (5, 30), (-3, 10)]
    records = [
        make_flight(**leg, dep_delay=dep, arr_delay=arr) for dep, arr in reported_delays
    ]
    records += [
        make_flight(tail_num="T1", crs_dep_time=1000, dep_delay=15, arr_delay=None)
    ] * 2
    made_up.write_tables(tmp_path, flight_records=records)
    legs = [
        leg[2:] for leg in collect_rows(delays.aircraft_knock_on_delays(spark, source))
    ]
    assert_same_rows(legs, [(900, 20, 30, None, None, 0), (1000, 15, None, 30, 60, 1)])
