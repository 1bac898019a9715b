"""DuckDB reference queries for the extract jobs."""

from tarmac.flights import COLUMNS, TEXT_COLUMNS
from tarmac.plans.inputs_sql import (
    FLIGHT_LINES,
    SAMPLE_OF_LINES,
    SPLIT_LINES,
    field_sql,
)


def _format_csv_field_sql(name: str) -> str:
    if name not in TEXT_COLUMNS:
        return f"coalesce(CAST({name} AS VARCHAR), 'NA')"
    text = f"translate({name}, chr(10) || chr(13), '  ')"
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return f"""coalesce(if(regexp_matches({text}, '[,"]'), {quoted}, {text}), 'NA')"""


ORIGIN_SUBSET = (
    f"SELECT line FROM {SPLIT_LINES} WHERE contains({field_sql('origin')}, 'SFO')"
)

ORIGIN_SUBSET_IN_SINGLE_FILE = f"SELECT line, 1 AS n_files FROM ({ORIGIN_SUBSET})"

EXPORTED_LINES = f"""
SELECT concat_ws(',', {", ".join(map(_format_csv_field_sql, COLUMNS))}) AS line FROM flight_records
"""

PROJECTED_FIELDS = f"""
SELECT line_id,
       {field_sql("unique_carrier")} AS unique_carrier, {field_sql("month")} AS month,
       {field_sql("origin")} AS origin, {field_sql("dest")} AS dest,
       {field_sql("arr_delay")} AS arr_delay, {field_sql("dep_delay")} AS dep_delay
FROM {FLIGHT_LINES}
"""

LINES_WITH_SENTINEL = f"""
SELECT line_id, array_to_string([if(x = 'NA', '-9999', x) FOR x IN f], ',') AS line
FROM {SPLIT_LINES}
"""

SCREENED_SAMPLE = f"SELECT * FROM {SAMPLE_OF_LINES}"

RECORDS_WITH_SENTINEL = "SELECT coalesce(COLUMNS(*), '-9999') FROM flight_records"

DELAYS_WITH_FLAGS = """
SELECT concat_ws('-', coalesce(unique_carrier, 'NA'), coalesce(CAST(month AS VARCHAR), 'NA'),
                 coalesce(origin, 'NA'), coalesce(dest, 'NA')) AS route_key,
       coalesce(flight.arr_delay, 0) AS arr_delay,
       coalesce(flight.dep_delay, 0) AS dep_delay,
       CAST(flight.arr_delay IS NOT NULL AS INT) AS arr_seen,
       CAST(flight.dep_delay IS NOT NULL AS INT) AS dep_seen
FROM flight_records AS flight
"""
