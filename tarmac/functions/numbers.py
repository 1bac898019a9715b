"""Column expressions for numbers, dates and deterministic random sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round to the nearest double with `bits` significant bits using Veltkamp splitting.

    The rounding is monotonic, so it can bucket values of any scale without knowing their minimum
    or maximum. Values large enough to overflow the product are clamped and share a bucket.
    """
    clamped = F.least(F.greatest(value, F.lit(-1e290)), F.lit(1e290))
    scaled = clamped * (2.0 ** (_DOUBLE_BITS - bits) + 1)
    return F.when(value.isNotNull(), scaled - (scaled - clamped))


def uniform(keys: Sequence[str], seed: int, draw_index: int = 0) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed, draw index and keys.

    Unlike `rand`, it is stable under reordering, repartitioning and recomputation. The hash skips
    nulls, so null flags are hashed as well to distinguish (1, null) from (null, 1).
    """
    null_flags = [F.isnull(key) for key in keys]
    key_hash = F.xxhash64(
        F.lit(seed).cast("long"), F.lit(draw_index), *keys, *null_flags
    )
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date in the years 1 to 9999, or return null if the date is invalid."""
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    date = F.when(in_range, F.date_add(F.make_date(year, month, F.lit(1)), day - 1))
    return F.when(F.month(date) == month, date)
