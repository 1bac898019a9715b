"""DuckDB SQL for the scores and error metrics of stored models."""

from tarmac.plans.fits_sql import build_fits_sql
from tarmac.plans.inputs_sql import BASELINE, FITTED, MODELS, SAMPLE_OF_RECORDS

LINEAR_PREDICTOR = f"""
SELECT unique_carrier, flight_num, day_of_week, distance, arr_delay,
       {FITTED} AS fitted, arr_delay - fitted AS residual
FROM {SAMPLE_OF_RECORDS}, {BASELINE}
"""

CANDIDATE_MODEL_ERRORS = f"""
SELECT model_name,
       count(residual) AS n,
       favg(residual) AS bias,
       favg(abs(residual)) AS mae,
       sqrt(favg(residual ** 2)) AS rmse
FROM (SELECT model_name, arr_delay - {FITTED} AS residual
      FROM {MODELS} LEFT JOIN {SAMPLE_OF_RECORDS} ON true)
GROUP BY ALL
"""

RESIDUALS_BY_ROUTE = f"""
SELECT origin, dest,
       count(*) AS n,
       favg(arr_delay - {FITTED}) AS mean_residual,
       median(arr_delay - {FITTED}) AS median_residual
FROM {SAMPLE_OF_RECORDS}, {build_fits_sql(SAMPLE_OF_RECORDS)}
GROUP BY ALL
"""
