"""DuckDB SQL for the least-squares fits of the delay model.

With one slope and one factor, the fit has a closed-form solution: the slope is the pooled
within-weekday estimate, and each weekday's regression line passes through that weekday's means.
"""

from tarmac.plans.inputs_sql import (
    FITTED,
    SAMPLE_OF_LINES,
    SAMPLE_OF_RECORDS,
    TERMS,
    delay_cross_products_sql,
)


def build_fits_sql(sample_sql: str, group_key: str = "true") -> str:
    """Build a subquery returning the sample size `n` and coefficients `b` per `fit_key`.

    `b` is null if the solution is not unique. `inverse` is the diagonal of the inverse of X'X.
    """
    return f"""(
      SELECT fit_key, n, mean_delay,
             if(len(x) = 7 AND varies,
                [y[1] - slope * x[1], slope]
                || [y[d] - y[1] - slope * (x[d] - x[1]) FOR d IN range(2, 8)],
                NULL) AS b,
             [1 / m[1] + x[1] ** 2 / sxx, 1 / sxx]
             || [1 / m[1] + 1 / m[d] + (x[d] - x[1]) ** 2 / sxx FOR d IN range(2, 8)] AS inverse
      FROM (SELECT fit_key, CAST(sum(m) AS BIGINT) AS n, sum(m * y) / sum(m) AS mean_delay,
                   sum(sxy) / sum(sxx) AS slope, sum(sxx) AS sxx, bool_or(varies) AS varies,
                   list(m ORDER BY day_of_week) AS m,
                   list(x ORDER BY day_of_week) AS x,
                   list(y ORDER BY day_of_week) AS y
            FROM (SELECT {group_key} AS fit_key, day_of_week, count(*) AS m,
                         avg(distance) / 1000 AS x, avg(arr_delay) AS y,
                         regr_sxy(arr_delay, distance / 1000) AS sxy,
                         regr_sxx(arr_delay, distance / 1000) AS sxx,
                         min(distance) < max(distance) AS varies
                  FROM {sample_sql}
                  GROUP BY ALL)
            GROUP BY fit_key)
    )"""


def _build_coefficients_sql(sample_sql: str) -> str:
    return (
        f"SELECT term, b[i + 1] AS coef, n FROM {build_fits_sql(sample_sql)}, {TERMS}"
    )


def _join_target_years(join_condition: str) -> str:
    return f"""(
      SELECT *
      FROM {SAMPLE_OF_RECORDS}
      JOIN (SELECT DISTINCT year AS target FROM {SAMPLE_OF_RECORDS}) ON {join_condition}
    )"""


FIT_ON_LINES = _build_coefficients_sql(SAMPLE_OF_LINES)

FIT_ON_RECORDS = _build_coefficients_sql(SAMPLE_OF_RECORDS)

DESIGN_MATRIX = f"""
SELECT CAST(1 AS DOUBLE) AS x0,
       distance / 1000 AS x1,
       {", ".join(f"CAST(day_of_week = {day} AS DOUBLE) AS x{day}" for day in range(2, 8))},
       CAST(arr_delay AS DOUBLE) AS y
FROM {SAMPLE_OF_RECORDS}
"""

CROSS_PRODUCTS = f"SELECT * FROM {delay_cross_products_sql(SAMPLE_OF_RECORDS)}"

REGRESSION_INFERENCE = f"""
WITH fit AS (FROM {build_fits_sql(SAMPLE_OF_RECORDS)}),
errors AS (
  SELECT sqrt(fsum((arr_delay - {FITTED}) ** 2) / nullif(count(*) - 8, 0)) AS sigma,
         1 - favg((arr_delay - {FITTED}) ** 2) / nullif(var_pop(arr_delay), 0) AS r_squared
  FROM {SAMPLE_OF_RECORDS}, fit
)
SELECT term, b[i + 1] AS coef, sigma * sqrt(inverse[i + 1]) AS std_error,
       coef / nullif(std_error, 0) AS t_value, n, sigma, r_squared
FROM fit, errors, {TERMS}
"""

REGRESSION_PER_ORIGIN = f"""
SELECT fit_key AS origin, term, b[i + 1] AS coef, n
FROM {build_fits_sql(SAMPLE_OF_RECORDS, "origin")}, {TERMS}
"""

FITS_THROUGH_YEAR = f"""
SELECT fit_key AS through_year, term, b[i + 1] AS coef, n
FROM {build_fits_sql(_join_target_years("year <= target"), "target")}, {TERMS}
"""

YEAR_CROSS_VALIDATION = f"""
SELECT year,
       count(*) AS n_test,
       sqrt(favg((arr_delay - {FITTED}) ** 2)) AS rmse,
       favg(abs(arr_delay - {FITTED})) AS mae,
       sqrt(favg((arr_delay - mean_delay) ** 2) FILTER (b IS NOT NULL)) AS rmse_mean_only
FROM {SAMPLE_OF_RECORDS}
LEFT JOIN {build_fits_sql(_join_target_years("year <> target"), "target")} ON year = fit_key
WHERE year IS NOT NULL
GROUP BY year
"""
