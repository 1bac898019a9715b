"""DuckDB SQL for feature vector statistics and coordinate descent on the feature vectors."""

from tarmac.plans.descents_sql import build_last_sweep_sql, build_sweeps_sql
from tarmac.plans.inputs_sql import cross_products_sql

_ENTRIES = """(
  SELECT CAST(number - 1 AS INT) AS pos, if(isfinite(entry), entry, NULL) AS value
  FROM (SELECT generate_subscripts(features, 1) AS number, unnest(features) AS entry
        FROM delay_features)
)"""

_PRODUCTS = cross_products_sql("""(
  SELECT [1.0] || features || [arr_delay] AS z
  FROM delay_features
  WHERE isfinite(arr_delay)
    AND len(features) = 48
    AND len([x FOR x IN features IF isfinite(x)]) = 48
)""")

_TERMS = "(SELECT i, if(i = 0, 'intercept', 'f' || (i - 1)) AS term FROM range(49) AS numbers(i))"

VECTOR_SUM = f"""
SELECT pos, count(value) AS n, fsum(value) AS total, fsum(value * value) AS sum_squares
FROM {_ENTRIES}
GROUP BY ALL
"""

FEATURE_MEDIANS = f"""
SELECT pos, count(value) AS n, median(value) AS median FROM {_ENTRIES} GROUP BY ALL
"""

WIDE_CROSS_PRODUCTS = f"SELECT * FROM {_PRODUCTS}"

WIDE_REGRESSION_DESCENT = build_last_sweep_sql(
    build_sweeps_sql(_PRODUCTS, n_terms=49), _TERMS
)
