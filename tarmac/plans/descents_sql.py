"""DuckDB reference queries for the coordinate descent jobs."""

from tarmac.plans.inputs_sql import (
    BASELINE,
    FITTED,
    SAMPLE_OF_LINES,
    SAMPLE_OF_RECORDS,
    TERMS,
    delay_cross_products_sql,
)


def build_sweeps_sql(
    products_sql: str, n_terms: int = 8, start: str = "", max_sweeps: int = 11
) -> str:
    """Build a recursive query for `sweep`, coefficients `b` and `change`, one update per step."""
    start = start or f"[CAST(0 AS DOUBLE) FOR x IN range({n_terms})]"
    return f"""(
      WITH RECURSIVE gram AS MATERIALIZED (
        SELECT i, list(value ORDER BY j) AS g FROM {products_sql} GROUP BY i
      ), steps(step, b, change) AS (
        SELECT 0, {start}, CAST(1 AS DOUBLE)
        UNION ALL
        SELECT step + 1,
               b[:i] || [b[i + 1] + move] || b[i + 2:],
               if(i = 0, 0, change) + abs(move)
        FROM (SELECT *, (g[-1] - list_dot_product(g[:-2], b)) / g[i + 1] AS move
              FROM steps JOIN gram ON i = step % {n_terms})
        WHERE i > 0 OR (change > 0.001 AND step < {max_sweeps * n_terms})
      )
      SELECT step // {n_terms} AS sweep, b, change
      FROM steps
      WHERE step > 0 AND step % {n_terms} = 0
    )"""


def build_last_sweep_sql(sweeps_sql: str, terms_sql: str = TERMS) -> str:
    return f"""
    SELECT term, b[i + 1] AS coef, sweep AS sweeps, change <= 0.001 AS converged
    FROM (FROM {sweeps_sql} ORDER BY sweep DESC LIMIT 1), {terms_sql}
    """


DESCENT_ON_LINES = build_last_sweep_sql(
    build_sweeps_sql(delay_cross_products_sql(SAMPLE_OF_LINES))
)

DESCENT_TRACE = f"""
SELECT sweep, term, b[i + 1] AS coef, change AS l1_change
FROM {build_sweeps_sql(delay_cross_products_sql(SAMPLE_OF_RECORDS))}, {TERMS}
"""

DESCENT_TO_CONVERGENCE = build_last_sweep_sql(
    build_sweeps_sql(
        delay_cross_products_sql(SAMPLE_OF_RECORDS), start=BASELINE, max_sweeps=500
    )
)

PARTIAL_RESIDUAL_PRODUCTS = f"""
SELECT term,
       fsum(x * (arr_delay - {FITTED} + b[i + 1] * x)) AS numerator,
       fsum(x * x) AS sum_squares,
       numerator / nullif(sum_squares, 0) AS updated_coef
FROM (SELECT *,
             CASE i WHEN 0 THEN 1 WHEN 1 THEN distance / 1000 WHEN day_of_week THEN 1 ELSE 0
             END AS x
      FROM {SAMPLE_OF_RECORDS}, {BASELINE}, {TERMS})
GROUP BY term
"""
