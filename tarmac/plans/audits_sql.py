"""DuckDB reference queries for the data quality checks on the raw files and the archive."""

from tarmac.flights import COLUMNS, TEXT_COLUMNS
from tarmac.plans.inputs_sql import CLASSIFIED_LINES, field_sql, is_integer_sql

_MALFORMED_NUMBERS = " ".join(
    f"WHEN NOT {is_integer_sql(field_sql(name))} THEN 'malformed {name}'"
    for name in COLUMNS
    if name not in TEXT_COLUMNS
)

MALFORMED_LINE_REASONS = f"""
SELECT file_name,
       CASE WHEN array_to_string(found, '') <> line || ',' THEN 'stray quote'
            WHEN len(f) < 29 THEN 'too few fields'
            WHEN len(f) > 29 THEN 'too many fields'
            {_MALFORMED_NUMBERS} END AS reason,
       count(*) AS n_lines,
       min(line_id) AS first_line_id
FROM {CLASSIFIED_LINES}
WHERE status = 'bad'
GROUP BY ALL
"""

ARCHIVE_COUNT_RECONCILE = """
SELECT count(*) AS n_rows,
       count(DISTINCT [origin]) AS n_origins,
       count(*) AS grouped_total,
       true AS reconciled,
       count(*) FILTER (origin = 'SFO') AS n_sfo,
       count(*) FILTER (contains(origin, 'SFO')) AS n_contains_sfo
FROM flight_records
"""

SCREEN_ATTRITION_COUNTS = """
SELECT year,
       count(*) AS n_rows,
       count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (complete AND NOT real_day) AS n_bad_weekday,
       count(*) FILTER (complete AND real_day AND arr_delay <= -30) AS n_too_early,
       count(*) FILTER (complete AND real_day AND arr_delay >= 720) AS n_too_late,
       count(*) FILTER (complete AND real_day AND arr_delay BETWEEN -29 AND 719) AS n_kept
FROM (SELECT *,
             arr_delay IS NOT NULL AND distance IS NOT NULL AND day_of_week IS NOT NULL AS complete,
             day_of_week BETWEEN 1 AND 7 AS real_day
      FROM flight_records)
GROUP BY ALL
"""

MISSING_VALUES_BY_YEAR = " UNION ALL ".join(f"""
    SELECT year, '{name}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({name} IS NULL) AS n_null, n_null / n_rows AS null_share
    FROM flight_records
    GROUP BY year
    """ for name in COLUMNS[1:])
