"""Field expressions for raw lines, which are split on every comma without trimming or unquoting."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null marker used in the text files, and the numeric sentinel for consumers that do not
# support nulls.
NULL_TOKEN = "NA"
SENTINEL = -9999

# Nine digits always fit in a 32-bit integer, so casting a match cannot fail.
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"

# Lines never contain a newline, so it can safely mark fields past the end of a line.
_OUT_OF_RANGE_MARKER = "\n"


def fields(line: Column | str, positions: Sequence[int]) -> list[Column]:
    """Extract the fields at zero-based positions, returning null where the line is too short."""
    if not positions or min(positions) < 0:
        raise ValueError("name at least one position, counting from 0")
    n_fields = max(positions) + 1
    prefix = F.substring_index(
        F.concat(line, F.lit(f",{_OUT_OF_RANGE_MARKER}" * n_fields)), ",", n_fields
    )
    return [
        F.nullif(slice_field(prefix, i, n_fields), F.lit(_OUT_OF_RANGE_MARKER))
        for i in positions
    ]


def get_field(line: Column | str, position: int) -> Column:
    """Return the field at a zero-based position, or null if the line is too short."""
    return fields(line, [position])[0]


def slice_field(line: Column | str, position: int, n_fields: int) -> Column:
    """Extract a field from a line known to have exactly `n_fields` fields.

    Slices the line's bytes from the nearer end. This is faster than `split`, which decodes the
    line and copies every field.
    """
    if position < n_fields / 2:
        return F.substring_index(F.substring_index(line, ",", position + 1), ",", -1)
    return get_first_field(F.substring_index(line, ",", position - n_fields))


def get_first_field(line: Column | str) -> Column:
    """Return the text before the first comma, or the whole line if there is no comma."""
    return F.substring_index(line, ",", 1)


def field_contains(line: Column | str, position: int, text: str) -> Column:
    """Check whether a field contains `text`, skipping extraction for lines that lack it."""
    return F.contains(line, F.lit(text)) & get_field(line, position).contains(text)


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and one to nine ASCII digits as an int; otherwise return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.cast("int"))


def replace_token(line: Column | str, token: str, replacement: str) -> Column:
    """Replace every field that equals `token`, including consecutive matches."""
    if "," in token + replacement:
        raise ValueError(
            "a token or replacement with a comma would change the number of fields"
        )
    escaped = re.escape(token)
    # Match the token first so that the lookbehind is evaluated only where the token occurs.
    field_pattern = f"{escaped}(?![^,])(?<![^,]{escaped})"
    return F.regexp_replace(
        line, field_pattern, re.sub(r"([\\$])", r"\\\1", replacement)
    )


def label(values: Iterable[Column | str], separator: str = "-") -> Column:
    """Concatenate values into a label, rendering nulls as `NA`.

    Different values can produce the same label, so group by the columns before labelling.
    """
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    parts = [F.coalesce(column.cast("string"), F.lit(NULL_TOKEN)) for column in columns]
    return F.concat_ws(separator, *parts)
