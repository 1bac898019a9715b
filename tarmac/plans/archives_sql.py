"""DuckDB reference queries for the archive jobs."""

from tarmac.flights import FLIGHT_KEY
from tarmac.plans.inputs_sql import GOOD_LINES, CLASSIFIED_LINES, SENTINEL_RECORDS

SENTINEL_ARCHIVE = f"SELECT * FROM {SENTINEL_RECORDS}"

TYPED_LINES = f"SELECT * EXCLUDE (file_name) FROM {GOOD_LINES}"

FILE_VALIDATION = f"""
SELECT file_name,
       count(*) FILTER (status = 'good') AS n_good,
       count(*) FILTER (status = 'bad') AS n_bad,
       min(line_id) FILTER (status = 'bad') AS first_bad_line_id,
       n_bad = 0 AS accepted
FROM {CLASSIFIED_LINES}
GROUP BY file_name
"""

ARCHIVE_CONTENTS = f"""
SELECT file_name, year, count(*) AS n, CAST(sum(arr_delay) AS BIGINT) AS total_arr_delay
FROM {GOOD_LINES}
GROUP BY ALL
"""

REVISED_ARCHIVE = f"""
WITH winners AS (
  SELECT * FROM flight_reports
  WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY)}
  QUALIFY row_number() OVER (
    PARTITION BY {", ".join(FLIGHT_KEY)} ORDER BY received_at DESC, report_id DESC
  ) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS report_id
FROM flight_records ANTI JOIN winners USING ({", ".join(FLIGHT_KEY)})
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM winners
"""

ORIGIN_SUBFOLDERS = """
SELECT nullif(origin, '') AS origin,
       count(*) AS n,
       CAST(sum(dep_delay) AS BIGINT) AS total_dep_delay
FROM flight_records
GROUP BY ALL
"""
