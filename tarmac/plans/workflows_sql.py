"""DuckDB SQL equivalents of the analyses run on reopened archives.

Each query shadows `flight_records` with a CTE of the archived flights and reuses an analysis query.
"""

from tarmac.plans.archives_sql import REVISED_ARCHIVE
from tarmac.plans.delays_sql import CARRIER_YEAR_PUNCTUALITY
from tarmac.plans.fits_sql import REGRESSION_INFERENCE
from tarmac.plans.inputs_sql import GOOD_LINES, SENTINEL_RECORDS

PUNCTUALITY_OF_CONVERTED_LINES = f"""
WITH flight_records AS (SELECT nullif(COLUMNS(*), '-9999') FROM {SENTINEL_RECORDS})
FROM ({CARRIER_YEAR_PUNCTUALITY})
"""

FIT_ON_CORRECTED_LINES = f"""
WITH flight_records AS MATERIALIZED (
  WITH flight_records AS (SELECT * EXCLUDE (line_id, file_name) FROM {GOOD_LINES})
  FROM ({REVISED_ARCHIVE})
)
FROM ({REGRESSION_INFERENCE}),
     (SELECT count(*) AS n_flights, count(report_id) AS n_reported FROM flight_records)
"""
