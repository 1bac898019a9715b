"""Schema, CSV layouts and default delay model for the airline on-time records."""

from dataclasses import replace

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tarmac.operators.cleaning import RowFilter
from tarmac.regression.design import Design, Factor, Numeric
from tarmac.sources.delimited import CsvLayout

# CSV columns in file order. Five are strings and the rest are integers.
COLUMNS = (
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "dep_time",
    "crs_dep_time",
    "arr_time",
    "crs_arr_time",
    "unique_carrier",
    "flight_num",
    "tail_num",
    "actual_elapsed_time",
    "crs_elapsed_time",
    "air_time",
    "arr_delay",
    "dep_delay",
    "origin",
    "dest",
    "distance",
    "taxi_in",
    "taxi_out",
    "cancelled",
    "cancellation_code",
    "diverted",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
TEXT_COLUMNS = ("unique_carrier", "tail_num", "origin", "dest", "cancellation_code")
DELAY_COLUMNS = ("arr_delay", "dep_delay")
DELAY_CAUSE_COLUMNS = COLUMNS[COLUMNS.index("carrier_delay") :]

SCHEMA = StructType(
    [
        StructField(name, StringType() if name in TEXT_COLUMNS else IntegerType())
        for name in COLUMNS
    ]
)

# Header rows use PascalCase names such as `DayOfWeek` and are detected by their first field.
HEADER_FIELDS = tuple(name.title().replace("_", "") for name in COLUMNS)
FIRST_HEADER_FIELD = HEADER_FIELDS[0]

QUOTED_LAYOUT = CsvLayout(SCHEMA, FIRST_HEADER_FIELD)
PLAIN_LAYOUT = CsvLayout(SCHEMA, FIRST_HEADER_FIELD, quoting=False)

DEFAULT_AIRPORT = "SFO"
ROUTE_MONTH_KEY = ("unique_carrier", "month", "origin", "dest")
FLIGHT_DATE_COLUMNS = ("year", "month", "day_of_month")
FLIGHT_KEY = (*FLIGHT_DATE_COLUMNS, "unique_carrier", "flight_num", "origin", "dest")

# When a flight has multiple reports, the latest one by these columns takes precedence.
REPORT_ORDER_COLUMNS = ("received_at", "report_id")

# Stored with each archived flight to trace it back to its source line or report.
LINEAGE_COLUMNS = ("line_id", "file_name", *REPORT_ORDER_COLUMNS)

# A flight is late if its arrival delay is at least this many minutes.
LATE_THRESHOLD_MINUTES = 15

# Regress arrival delay on distance (thousands of miles) and day of week (reference level: Monday).
DELAY_MODEL = Design(
    response="arr_delay",
    numeric=(Numeric("distance", unit=1000),),
    factors=(Factor("day_of_week", levels=(1, 2, 3, 4, 5, 6, 7), prefix="day"),),
)

# Select flights with valid model inputs. The second filter also excludes delay outliers.
COMPLETE_FLIGHTS_FILTER = RowFilter(
    required=("day_of_week", "distance", "arr_delay"), within={"day_of_week": (1, 7)}
)
DELAY_SAMPLE_FILTER = replace(
    COMPLETE_FLIGHTS_FILTER, strictly_within={"arr_delay": (-30, 720)}
)


def get_column_positions(*names: str) -> dict[str, int]:
    """Map each column name to its zero-based position in a CSV line."""
    return {name: COLUMNS.index(name) for name in names}
