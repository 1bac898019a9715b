"""DuckDB SQL fragments shared by the queries of several jobs."""

from tarmac.flights import COLUMNS, TEXT_COLUMNS


def field_sql(name: str) -> str:
    """Build SQL that extracts a flight column's raw text from the field list `f`."""
    return f"f[{COLUMNS.index(name) + 1}]"


def is_integer_sql(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?[0-9]{{1,9}}')"


def integer_field_sql(name: str) -> str:
    """Build SQL that casts a flight column's field to int, or null if it is not an integer."""
    return f"CAST(CASE WHEN {is_integer_sql(field_sql(name))} THEN {field_sql(name)} END AS INT)"


def typed_columns_sql(fill_value: str) -> str:
    """Build SQL that casts all flight columns from the list `f`, using `fill_value` for nulls."""
    return ", ".join(
        f"TRY_CAST(coalesce({field_sql(name)}, {fill_value})"
        f" AS {'VARCHAR' if name in TEXT_COLUMNS else 'INT'}) AS {name}"
        for name in COLUMNS
    )


_INTEGER_FIELDS_VALID = " AND ".join(
    f"coalesce({is_integer_sql(field_sql(name))}, true)"
    for name in COLUMNS
    if name not in TEXT_COLUMNS
)

VALID_FLIGHT_DATE = """
  CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day_of_month)) END
"""

SPLIT_LINES = "(SELECT *, string_split(line, ',') AS f FROM flight_lines)"
FLIGHT_LINES = f"(SELECT * FROM {SPLIT_LINES} WHERE f[1] <> 'Year')"

SENTINEL_RECORDS = f"""(
  SELECT {typed_columns_sql("'-9999'")}
  FROM (SELECT [nullif(x, 'NA') FOR x IN string_split(line, ',')] AS f FROM flight_lines)
  WHERE len(f) = 29 AND {_INTEGER_FIELDS_VALID}
)"""

# A line is well-formed if its matched fields, each with a trailing comma, cover the entire line.
CLASSIFIED_LINES = f"""(
  SELECT *,
         CASE WHEN starts_with(line, 'Year,') THEN 'header'
              WHEN array_to_string(found, '') = line || ',' AND len(f) = 29 AND {_INTEGER_FIELDS_VALID}
              THEN 'good'
              ELSE 'bad' END AS status
  FROM (
    SELECT *, [nullif(nullif(replace(x[:-2], '"', ''), 'NA'), '') FOR x IN found] AS f
    FROM (SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),') AS found FROM flight_lines)
  )
)"""
GOOD_LINES = f"""(
  SELECT line_id, file_name, {typed_columns_sql("NULL")} FROM {CLASSIFIED_LINES} WHERE status = 'good'
)"""

_SAMPLE_FILTER = """
  day_of_week BETWEEN 1 AND 7 AND distance IS NOT NULL AND arr_delay > -30 AND arr_delay < 720
"""
SAMPLE_OF_RECORDS = f"(SELECT * FROM flight_records WHERE {_SAMPLE_FILTER})"
SAMPLE_OF_LINES = f"""(
  SELECT *
  FROM (SELECT line_id,
               {integer_field_sql("day_of_week")} AS day_of_week,
               {integer_field_sql("distance")} AS distance,
               {integer_field_sql("arr_delay")} AS arr_delay
        FROM {FLIGHT_LINES})
  WHERE {_SAMPLE_FILTER}
)"""

TERMS = """(
  SELECT CAST(i AS INT) AS i,
         CASE i WHEN 0 THEN 'intercept' WHEN 1 THEN 'distance' ELSE 'day_' || i END AS term
  FROM range(8) AS numbers(i)
)"""

# Each model's coefficients as a list `b`, and a flight's fitted value computed from `b`.
MODELS = f"""(
  SELECT model_name, list(coalesce(coef, 0) ORDER BY i) AS b
  FROM (SELECT * FROM (SELECT DISTINCT model_name FROM delay_models), {TERMS})
  LEFT JOIN delay_models USING (model_name, term)
  GROUP BY model_name
)"""
BASELINE = f"""(
  SELECT list(coalesce(coef, 0) ORDER BY i) AS b
  FROM {TERMS} LEFT JOIN (FROM delay_models WHERE model_name = 'baseline') USING (term)
)"""
FITTED = """(
  b[1] + b[2] * (distance / 1000)
  + CASE WHEN day_of_week = 1 THEN 0 WHEN day_of_week BETWEEN 2 AND 7 THEN b[day_of_week + 1] END
)"""


def cross_products_sql(vectors_sql: str) -> str:
    """Build a subquery that sums the outer products of vectors `z` into `i`, `j` and `value`."""
    return f"""(
      SELECT CAST(i - 1 AS INT) AS i, CAST(j - 1 AS INT) AS j, fsum(a * b) AS value
      FROM (SELECT i, a, generate_subscripts(z, 1) AS j, unnest(z) AS b
            FROM (SELECT z, generate_subscripts(z, 1) AS i, unnest(z) AS a FROM {vectors_sql}))
      GROUP BY ALL
    )"""


def delay_cross_products_sql(sample_sql: str) -> str:
    """Build a subquery for the cross-products of the delay model's terms and response."""
    day_indicators = ", ".join(
        f"CAST(day_of_week = {day} AS DOUBLE)" for day in range(2, 8)
    )
    return cross_products_sql(
        f"(SELECT [1, distance / 1000, {day_indicators}, arr_delay] AS z FROM {sample_sql})"
    )
