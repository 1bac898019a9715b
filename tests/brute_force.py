"""Reference implementations of linear models, using a full in-memory design matrix."""

import numpy as np

from tests.made_up import read_rows


def read_complete_flights(data_dir: str) -> list[dict]:
    return [
        record
        for record in read_rows(data_dir, "flight_records")
        if None not in (record["distance"], record["arr_delay"])
        and record["day_of_week"] in range(1, 8)
    ]


def sample(data_dir: str) -> list[dict]:
    return [
        record
        for record in read_complete_flights(data_dir)
        if -30 < record["arr_delay"] < 720
    ]


def column(records: list[dict], name: str) -> np.ndarray:
    return np.array([record[name] for record in records], dtype=float)


def build_delay_matrix(records: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    terms = build_design_columns(records, ["distance"], ["day_of_week"])
    return np.column_stack(list(terms.values())), column(records, "arr_delay")


def build_design_columns(
    records: list[dict], numeric: list[str], categorical: list[str]
) -> dict:
    """Return design columns keyed by (predictor, level). Indicators are boolean to save memory."""
    terms = {("intercept", ""): np.ones(len(records))}
    for name in numeric:
        terms[name, ""] = column(records, name) / (1000 if name == "distance" else 1)
    for name in categorical:
        levels = sorted({record[name] for record in records} - {None})
        level_to_code = {level: code for code, level in enumerate(levels)}
        codes = np.array([level_to_code.get(record[name], -1) for record in records])
        terms.update(
            {(name, str(level)): codes == level_to_code[level] for level in levels[1:]}
        )
    return terms


def read_feature_matrix(
    data_dir: str, width: int = 48
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        [1.0, *row["features"], row["arr_delay"]]
        for row in read_rows(data_dir, "delay_features")
        if len(row["features"] or []) == width
    ]
    matrix = np.array(rows, dtype=float)
    matrix = matrix[np.isfinite(matrix).all(axis=1)]
    return matrix[:, :-1], matrix[:, -1]


def solve_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(x, axis=0)
    return np.linalg.lstsq(x / norms, y, rcond=None)[0] / norms


def run_reference_descent(
    columns, y: np.ndarray, tolerance=0.001, max_sweeps=11
) -> tuple[np.ndarray, int]:
    """Run coordinate descent, one data pass per update. Return the coefficients and sweep count."""
    coefs = np.zeros(len(columns))
    residuals = y.copy()
    for sweep in range(1, max_sweeps + 1):
        previous_coefs = coefs.copy()
        for index, values in enumerate(columns):
            nonzero_rows = np.flatnonzero(values)
            x = values[nonzero_rows].astype(float)
            step = x @ residuals[nonzero_rows] / (x @ x)
            coefs[index] += step
            residuals[nonzero_rows] -= step * x
        if np.abs(coefs - previous_coefs).sum() <= tolerance:
            break
    return coefs, sweep
