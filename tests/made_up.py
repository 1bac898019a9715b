"""Synthetic test data. All flights, codes and malformed lines here are fictitious."""

import bz2
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tarmac.flights import COLUMNS, TEXT_COLUMNS

_FLIGHT_FIELDS = [
    (name, pa.string() if name in TEXT_COLUMNS else pa.int32()) for name in COLUMNS
]
SCHEMAS = {
    "flight_records": pa.schema(_FLIGHT_FIELDS),
    "flight_reports": pa.schema(
        [("report_id", "int64"), ("received_at", "timestamp[us]"), *_FLIGHT_FIELDS]
    ),
    "flight_lines": pa.schema(
        [("line_id", "int64"), ("file_name", "string"), ("line", "string")]
    ),
    "delay_features": pa.schema(
        [
            ("obs_id", "int64"),
            ("features", pa.list_(pa.float64())),
            ("arr_delay", "double"),
        ]
    ),
    "delay_models": pa.schema(
        [("model_name", "string"), ("term", "string"), ("coef", "double")]
    ),
}

HEADER = ",".join(name.title().replace("_", "") for name in COLUMNS)

# Strings that exercise edge cases in sorting, splitting, escaping and file naming.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "NA",
        "na",
        "QNA",
        "NAX",
        "sfo",
        "SFO ",
        " SFO",
        "XSFO",
        "Q-7",
        "Q:7",
        "-9999",
    ),
    *(
        "QÖX",
        "ＳＦＯ",
        "😀",
        "\uffff",
        "\ufeffSFO",
        "\x00",
        "\t",
        "\u2028",
        "\\",
        "a/b",
        "%41",
        "#",
    ),
    *(
        '"',
        '"SFO"',
        'T1"Q',
        '"T1,spare"',
        '""',
        '"NA"',
        "a,b",
        "__HIVE_DEFAULT_PARTITION__",
    ),
    "T" * 3000,
]
EDGE_CASE_NUMERIC_STRINGS = [
    *(
        "",
        "NA",
        "+7",
        "-0",
        "007",
        "1.5",
        "1e2",
        " 5",
        "5 ",
        "-",
        "x",
        "٣",
        '"5"',
        '""',
        '"NA"',
    ),
    *("999999999", "-999999999", "1000000000", "0000000001", "5\u2028", "-30", "720"),
]
EDGE_CASE_NUMBERS = [
    None,
    None,
    0,
    -1,
    8,
    13,
    32,
    -30,
    -29,
    719,
    720,
    2400,
    2401,
    1275,
    -9999,
]
EXTREME_NUMBERS = [2**31 - 1, -(2**31)]
EDGE_CASE_FILE_NAMES = [
    "1987.csv",
    "2008.csv",
    "_a b+c%20.csv",
    ".hidden",
    "Ö/[x]*.csv.gz",
    "",
]


def make_flight(**values) -> dict:
    """Return a default flight record with the given column overrides."""
    defaults = {
        **dict.fromkeys(COLUMNS),
        **{"year": 2008, "month": 10, "day_of_month": 6, "day_of_week": 1},
        **{"unique_carrier": "Q7", "flight_num": 1, "origin": "SFO", "dest": "QZX"},
        **{
            "arr_delay": 0,
            "dep_delay": 0,
            "distance": 500,
            "cancelled": 0,
            "diverted": 0,
        },
    }
    return {**defaults, **values}


def line(**values) -> str:
    return ",".join(
        "NA" if value is None else str(value)
        for value in make_flight(**values).values()
    )


def make_report(report_id: int, hours: float = 0, **values) -> dict:
    """Return a report received `hours` after the start of the default flight date."""
    received_at = datetime(2008, 10, 6) + timedelta(hours=hours)
    return {"report_id": report_id, "received_at": received_at, **make_flight(**values)}


def make_numbered_lines(files: dict[str, list[str]], first_id: int = 1) -> list[dict]:
    """Build `flight_lines` rows from a mapping of file names to lines."""
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    return [
        {"line_id": line_id, "file_name": name, "line": text}
        for line_id, (name, text) in enumerate(lines, first_id)
    ]


def make_noiseless_flights(coefs=(5, 2, -1, 0, 2, 3, -3, 1)) -> list[dict]:
    """Return flights whose delays exactly follow the delay model with the given coefficients."""
    return [
        make_flight(
            day_of_week=day,
            distance=miles,
            arr_delay=coefs[0]
            + coefs[1] * miles // 1000
            + (coefs[day] if day > 1 else 0),
        )
        for day in range(1, 8)
        for miles in (500, 1000, 1500, 2000)
    ]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append the rows to each named table in `data_dir` as a new Parquet part file."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), part_path)
    return str(data_dir)


def read_rows(source: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def write_text_files(data_dir: Path, files: dict[str, list[str]]) -> str:
    """Write text files, compressed if their name ends in `.bz2`."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        content = "".join(f"{text}\n" for text in lines).encode()
        (data_dir / name).write_bytes(
            bz2.compress(content) if name.endswith(".bz2") else content
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """All tables, in three files each, with nulls, copies, dirt and one dominant route."""
    rng = random.Random(7)
    records = _make_edge_case_records(rng, 1500)
    tables = {
        "flight_records": records,
        "flight_reports": _make_edge_case_reports(rng, records),
        "flight_lines": _make_edge_case_lines(rng),
        "delay_features": _make_edge_case_features(rng),
        "delay_models": [
            dict(zip(SCHEMAS["delay_models"].names, row))
            for row in [
                ("baseline", "intercept", 4.5),
                ("baseline", "distance", -1e-5),
                ("baseline", "day_7", 2.25),
                ("baseline", "Day_2", 100.0),
                ("Baseline", "day_3", -3.0),
                ("it's {unknown}", "taxi_out", 1.0),
            ]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    for part in range(3):
        write_tables(data_dir, **{name: rows[part::3] for name, rows in tables.items()})
    return str(data_dir)


def _make_random_flight(rng: random.Random) -> dict:
    flight_date = datetime(rng.choice([1987, 2007, 2008]), 1, 1) + timedelta(
        rng.randrange(365)
    )
    route = {
        "month": flight_date.month,
        "unique_carrier": rng.choice(["Q7", "X1", "Z3"]),
        "origin": rng.choice(["SFO", "QZX", "XLM", "ZDM"]),
        "dest": rng.choice(["SFO", "QZX", "XLM"]),
    }
    return make_flight(
        **(route if rng.random() < 2 / 3 else {}),
        year=flight_date.year,
        day_of_month=flight_date.day,
        day_of_week=flight_date.isoweekday(),
        dep_time=rng.randrange(2400),
        crs_dep_time=rng.randrange(2400),
        flight_num=rng.randrange(5),
        tail_num=f"T{rng.randrange(60)}",
        arr_delay=int(rng.expovariate(0.04)) - 20,
        dep_delay=int(rng.expovariate(0.08)) - 5,
        distance=rng.randrange(100, 3000, 100),
        cancelled=int(rng.random() < 0.1),
        nas_delay=rng.choice([None, 0, 12]),
    )


def _make_edge_case_records(rng: random.Random, count: int) -> list[dict]:
    records = []
    for _ in range(count):
        record = _make_random_flight(rng)
        for column in rng.sample(COLUMNS, rng.choice([0, 0, 2, 6])):
            if column in TEXT_COLUMNS:
                record[column] = rng.choice(
                    [None, None, None, "a\nb\r", *EDGE_CASE_STRINGS]
                )
            else:
                extremes = [] if column == "distance" else EXTREME_NUMBERS
                record[column] = rng.choice([*EDGE_CASE_NUMBERS, *extremes])
        records.append(record)
    return [*records, *records[:40], dict.fromkeys(COLUMNS)]


def _make_edge_case_reports(rng: random.Random, records: list[dict]) -> list[dict]:
    reports = []
    flights = [*_make_edge_case_records(rng, 100), *rng.choices(records[:80], k=150)]
    for report_id, flight in enumerate(flights, -5):
        try:
            day_start = datetime(
                flight["year"], flight["month"], flight["day_of_month"]
            )
        except (TypeError, ValueError):
            day_start = datetime(2008, 11, 2)
        received_at = day_start + timedelta(
            hours=rng.choice([-1e-6, 0, 5, 5, 72 - 1e-6, 72, 500])
        )
        corrected = {**flight, "taxi_in": report_id}
        reports.append(
            {"report_id": report_id, "received_at": received_at, **corrected}
        )
    return [*reports, *reports[:30], *[reports[50]] * 150]


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    def make_random_line() -> str:
        flight = _make_random_flight(rng)
        for column in rng.sample(COLUMNS, rng.choice([0, 0, 1, 3])):
            if column != "distance":
                flight[column] = rng.choice(
                    EDGE_CASE_STRINGS
                    if column in TEXT_COLUMNS
                    else EDGE_CASE_NUMERIC_STRINGS
                )
        text = line(**flight)
        malformed = [
            text[: rng.randrange(80)],
            f"{text},",
            text * 2,
            text.replace(",", ";"),
        ]
        return rng.choice([*malformed, *[text] * 30])

    extra_lines = [
        "",
        "NA",
        "NA,NA,,NA",
        "Year",
        "Year,",
        "Years" + HEADER[4:],
        HEADER,
        "," * 28,
    ]
    files = {
        name: [HEADER, *(make_random_line() for _ in range(250)), *extra_lines]
        for name in EDGE_CASE_FILE_NAMES
    }
    files["marked.csv"] = [f"\ufeff{HEADER}", line(distance="NA"), line(distance="1.5")]
    files["headers.csv"] = [HEADER, HEADER]
    files["clean.csv"] = [HEADER, *[line(tail_num='"T1,spare"', air_time="")] * 300]
    return make_numbered_lines(files, first_id=-100)


def _make_edge_case_features(rng: random.Random) -> list[dict]:
    np_rng = np.random.default_rng(rng.randrange(100))
    continuous = np_rng.normal(size=(400, 24)) + np_rng.normal(size=(400, 1))
    vectors = np.c_[
        continuous * np.logspace(-2, 3, 24) + 50, np_rng.random((400, 24)) < 0.3
    ]
    delays = 9 * continuous[:, 3] - 4 * continuous[:, 20] + 6 * vectors[:, 30]
    delays += np_rng.normal(size=400)
    rows = list(zip(vectors.tolist(), delays.tolist()))
    valid_vector = rows[0][0]
    rows += [rows[0]] * 200
    rows += [
        (vector, 1.0)
        for vector in (
            None,
            [],
            valid_vector[:47],
            [*valid_vector, 1.0, None, math.nan],
        )
    ]
    for invalid_value in (None, math.nan, math.inf, -math.inf):
        rows += [
            ([invalid_value, *valid_vector[1:]], 1.0),
            (valid_vector, invalid_value),
        ]
    return [
        {"obs_id": obs_id, "features": features, "arr_delay": delay}
        for obs_id, (features, delay) in enumerate(rows)
    ]
