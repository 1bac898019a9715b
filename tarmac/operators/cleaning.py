"""Parsing raw lines into fields, filtering rows and filling missing values."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import all_of, with_pushdown_barrier
from tarmac.functions.fields import SENTINEL, parse_integer, fields, get_first_field


def drop_headers(lines_df: DataFrame, header: str) -> DataFrame:
    """Drop lines whose first field equals `header`, regardless of their position in the file."""
    return lines_df.filter(get_first_field("line") != header)


def select_fields(
    lines_df: DataFrame,
    positions: Mapping[str, int],
    integers: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the `keep` columns and the named fields of `line`, parsing each line only once.

    Out-of-range positions yield null. Fields remain raw strings, except for those listed in
    `integers`, which are parsed as ints (null if invalid).
    """
    fields_df = lines_df.withColumns(
        dict(zip(positions, fields("line", list(positions.values()))))
    )
    columns = {name: F.col(name) for name in positions}
    columns.update({name: parse_integer(columns[name]) for name in integers})
    return fields_df.select(*keep, with_pushdown_barrier(**columns))


@dataclass(frozen=True)
class RowFilter:
    """Null and range checks that a row must pass to be included in a sample.

    `required` columns must not be null. `within` maps columns to inclusive bounds, and
    `strictly_within` maps columns to exclusive bounds.
    """

    required: Sequence[str] = ()
    within: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    strictly_within: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The columns referenced by the filter."""
        return list(
            dict.fromkeys([*self.required, *self.within, *self.strictly_within])
        )

    def passes(self) -> Column:
        not_null_checks = [F.col(name).isNotNull() for name in self.required]
        inclusive_checks = [
            F.col(name).between(*bounds) for name, bounds in self.within.items()
        ]
        exclusive_checks = [
            (F.col(name) > low) & (F.col(name) < high)
            for name, (low, high) in self.strictly_within.items()
        ]
        return all_of([*not_null_checks, *inclusive_checks, *exclusive_checks])

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self.passes())

    def verdict(self) -> Column:
        """Return each row's first rejection reason, or `kept` if it passes all checks.

        Reasons are checked in order: `incomplete`, then `<column> outside` for `within`, then
        `<column> low` and `<column> high` for `strictly_within`.
        """
        reason = F.when(
            ~all_of(F.col(name).isNotNull() for name in self.columns), "incomplete"
        )
        for name, bounds in self.within.items():
            reason = reason.when(~F.col(name).between(*bounds), f"{name} outside")
        for name, (low, high) in self.strictly_within.items():
            reason = reason.when(F.col(name) <= low, f"{name} low")
            reason = reason.when(F.col(name) >= high, f"{name} high")
        return reason.otherwise("kept")


def fill_nulls(df: DataFrame, sentinel: int = SENTINEL) -> DataFrame:
    """Fill nulls with `sentinel` in numeric columns and `str(sentinel)` in string columns."""
    return df.fillna(sentinel).fillna(str(sentinel))


def fill_with_flags(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Fill nulls with 0 in each `flags` column and add an indicator (1 if originally non-null)."""
    indicators = {
        flag: F.col(name).isNotNull().cast("int") for name, flag in flags.items()
    }
    return df.withColumns(indicators).fillna(0, subset=list(flags))
