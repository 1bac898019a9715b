"""Validation and parsing of CSV lines against a declared schema.

Spark's CSV reader validates only the columns a query reads and tolerates stray quotes. This module
validates every field with one regex first, so a line's validity does not depend on column pruning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tarmac.functions.columns import with_pushdown_barrier
from tarmac.functions.fields import NULL_TOKEN, slice_field

HEADER, GOOD, BAD = "header", "good", "bad"

# Regex for each numeric type. Every match is safe to cast, and the most common form comes first.
_NUMERIC_PATTERNS = {
    "int": r"\d{1,9}+|[+-]\d{1,9}+",
    "bigint": r"\d{1,18}+|[+-]\d{1,18}+",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?",
}
_QUOTABLE_TEXT_PATTERN = '(?:"[^"]*+"|[^,"]*+)'

# Lines never contain a line feed, so using it as the quote or escape character disables the option.
_UNQUOTED_CSV_OPTIONS = {
    "nullValue": NULL_TOKEN,
    "quote": "\n",
    "escape": "\n",
    "mode": "FAILFAST",
}
_QUOTED_CSV_OPTIONS = {**_UNQUOTED_CSV_OPTIONS, "quote": '"', "emptyValue": NULL_TOKEN}

# `from_csv` treats U+FFFF as a line terminator, so substitute a carriage return while parsing.
_CSV_LINE_END, _STAND_IN = "\uffff", "\r"


@dataclass(frozen=True)
class CsvLayout:
    """The schema and CSV dialect of a line.

    With `quoting`, a fully double-quoted field may contain commas, any other quote makes the line
    malformed, and an empty field is null like `NA`. Without it, quotes are literal characters,
    empty strings are preserved, and an empty numeric field makes the line malformed. A line is a
    header if its first field equals `header`.
    """

    schema: StructType
    header: str
    quoting: bool = True

    def is_header(self) -> Column:
        return F.col("line").startswith(f"{self.header},")

    def status(self) -> Column:
        """Return an expression that classifies `line` as `HEADER`, `GOOD` or `BAD`."""
        line = F.col("line")
        is_valid = line.rlike(self._pattern(quotes=False))
        if self.quoting:
            is_valid_quoted = line.rlike(self._pattern(quotes=True))
            is_valid = F.when(line.contains('"'), is_valid_quoted).otherwise(is_valid)
        return F.when(self.is_header(), HEADER).when(is_valid, GOOD).otherwise(BAD)

    def fault(self) -> Column:
        """Return why `line` is malformed: a stray quote, field count or first invalid number."""
        fields = F.split("line", ",")
        if self.quoting:
            terminated_line = F.concat("line", F.lit(","))
            fields = F.regexp_extract_all(
                terminated_line, F.lit(f"({_QUOTABLE_TEXT_PATTERN}),")
            )
        patterns = [rf"\A{pattern}\z" for pattern in self._field_patterns(self.quoting)]
        error_position = F.array_position(
            F.zip_with(fields, F.lit(patterns), F.rlike), False
        )
        return (
            F.when(F.array_join(fields, ",") != F.col("line"), "stray quote")
            .when(F.size(fields) < len(self.schema), "too few fields")
            .when(F.size(fields) > len(self.schema), "too many fields")
            .otherwise(
                F.concat(
                    F.lit("malformed "), F.lit(self.schema.names)[error_position - 1]
                )
            )
        )

    def classify(self, lines: DataFrame) -> DataFrame:
        """Add a `status` column to the lines."""
        return lines.select("*", with_pushdown_barrier(status=self.status()))

    def typed(self, classified_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the `keep` columns and the parsed columns (null unless `status` is `GOOD`)."""
        line = F.when(F.col("status") == GOOD, F.col("line"))
        options = _QUOTED_CSV_OPTIONS if self.quoting else _UNQUOTED_CSV_OPTIONS
        row = F.from_csv(
            _replace(line, _CSV_LINE_END, _STAND_IN), self.schema.toDDL(), options
        )

        def extract_string(position: int, name: str) -> Column:
            if self.quoting:
                return _replace(F.col(name), _STAND_IN, _CSV_LINE_END)
            # Slicing the raw line preserves empty strings and lets filters run before parsing.
            return F.nullif(
                slice_field(line, position, len(self.schema)), F.lit(NULL_TOKEN)
            )

        string_columns = {
            column.name: extract_string(position, column.name)
            for position, column in enumerate(self.schema)
            if column.dataType == StringType()
        }
        parsed_df = classified_df.select("*", with_pushdown_barrier(_row=row)).select(
            "*", "_row.*"
        )
        return parsed_df.withColumns(string_columns).select(*keep, *self.schema.names)

    def parse(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse valid lines into typed rows, dropping headers and malformed lines."""
        return self.typed(self.classify(lines).filter(F.col("status") == GOOD), keep)

    def _pattern(self, quotes: bool) -> str:
        return rf"\A{','.join(self._field_patterns(quotes))}\z"

    def _field_patterns(self, quotes: bool) -> list[str]:
        return [
            self._field_pattern(c.dataType.simpleString(), quotes) for c in self.schema
        ]

    def _field_pattern(self, dtype: str, quotes: bool) -> str:
        if dtype == "string":
            return _QUOTABLE_TEXT_PATTERN if quotes else "[^,]*+"
        if dtype not in _NUMERIC_PATTERNS:
            raise ValueError(f"a line cannot hold a column of type {dtype}")
        pattern = (
            f"(?:{NULL_TOKEN}|{_NUMERIC_PATTERNS[dtype]}{'|' if self.quoting else ''})"
        )
        return f'(?:"{pattern}"|{pattern})' if quotes else pattern


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
