"""A sequence backed by value counts that stores each of a group's distinct values once."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import accumulate


class CountedValues(Sequence):
    """List-like view of all values, including duplicates. Arrays and structs become tuples.

    `counts` maps each value to its frequency. Reading it instead of iterating takes time
    proportional to the number of distinct values rather than the number of rows.
    """

    def __init__(self, value_counts: Iterable[tuple[object, int]]):
        self.counts: Counter = Counter()
        for value, count in value_counts:
            self.counts[_to_hashable(value)] += count
        self._values = list(self.counts)
        self._through = list(accumulate(self.counts.values(), initial=0))

    def __len__(self) -> int:
        return self._through[-1]

    def __iter__(self) -> Iterator:
        return self.counts.elements()

    def __getitem__(self, index: int | slice):
        resolved_index = range(len(self))[index]
        if isinstance(resolved_index, range):
            return [self[i] for i in resolved_index]
        return self._values[bisect_right(self._through, resolved_index) - 1]

    def __contains__(self, value: object) -> bool:
        return _to_hashable(value) in self.counts

    def count(self, value: object) -> int:
        return self.counts[_to_hashable(value)]


def median_from_counts(
    value_counts: Iterable[tuple[float | None, int]],
) -> float | None:
    """Return the median of (value, count) pairs, ignoring nulls, or `None` if no values remain."""
    sorted_values = CountedValues(
        sorted(pair for pair in value_counts if pair[0] is not None)
    )
    if not sorted_values:
        return None
    return (
        sorted_values[(len(sorted_values) - 1) // 2]
        + sorted_values[len(sorted_values) // 2]
    ) / 2


def _to_hashable(value: object) -> Hashable:
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return _to_hashable(list(value.values())) if isinstance(value, dict) else value
