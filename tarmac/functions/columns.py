"""General helpers for building column expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; the result is true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash the keys for use as the leading sort key when Spark sorts only to group equal keys.

    Spark compares an eight-byte prefix of the first key and falls back to a slow full-row
    comparison on ties. With a low-cardinality leading key such as carrier or year, nearly every
    comparison would take the slow path.
    """
    return F.xxhash64(F.lit(0), *keys)


def named_struct(**columns: Column) -> Column:
    """Build a struct using the keyword names as field names."""
    return F.struct(*[column.alias(name) for name, column in columns.items()])


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns for a `select` so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, so a line would be split and
    parsed again for every predicate on its fields. A generator that yields exactly one row blocks
    the pushdown.
    """
    return F.inline(F.array(named_struct(**columns)))
