"""Exact distributed weighted quantiles, using iterative histogram refinement instead of a sort."""

import math
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.runtime import collect_bounded, create_local_df

_BINS_PER_PASS = 2**16
_FEWEST_BINS, _MOST_BINS = 16, 2048


class CutSearch(NamedTuple):
    """A key range [`low`, `high`] to search, and the target cumulative `weight` within it."""

    low: float
    high: float
    weight: float


def find_weighted_cuts(
    points_df: DataFrame, searches: dict[int, CutSearch], tolerance: float = 0
) -> dict[int, float]:
    """Find each group's cut point, where the total weight of smaller keys is closest to the target.

    `points_df` has columns `group`, `key` (a finite double) and `weight`, and is scanned once per
    pass. Each pass builds a weighted histogram and narrows the search to the bin containing the
    cut, until that bin has a single key or a weight of at most `tolerance`. Only bin aggregates
    are shuffled and collected, and their count depends only on the number of groups.
    """
    cuts = {}
    while searches:
        next_searches = {}
        for group, bins in groupby(
            _collect_histograms(points_df, searches), itemgetter("group")
        ):
            remaining = searches[group].weight
            for cut_bin in bins:
                remaining -= cut_bin["weight"]
                if remaining < 0:
                    break
            remaining += cut_bin["weight"]
            if (
                cut_bin["low"] < cut_bin["high"]
                and cut_bin["weight"] > max(tolerance, remaining)
                and remaining
            ):
                next_searches[group] = CutSearch(
                    cut_bin["low"], cut_bin["high"], remaining
                )
            elif 2 * remaining <= cut_bin["weight"]:
                cuts[group] = cut_bin["low"]
            else:
                cuts[group] = math.nextafter(cut_bin["high"], math.inf)
        searches = next_searches
    return cuts


def _collect_histograms(
    points_df: DataFrame, searches: dict[int, CutSearch]
) -> list[dict]:
    num_bins = min(max(_BINS_PER_PASS // len(searches), _FEWEST_BINS), _MOST_BINS)
    ranges = [(group, search.low, search.high) for group, search in searches.items()]
    ranges = create_local_df(
        points_df.sparkSession, ranges, "group int, low double, high double"
    )
    key = F.col("key")
    low = F.col("low")
    high = F.col("high")
    histograms_df = (
        points_df.join(F.broadcast(ranges), "group")
        .filter(key.between(low, high))
        .groupBy(
            "group",
            F.floor(F.try_divide(key - low, high - low) * num_bins).alias("bin"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
    )
    histograms = collect_bounded(histograms_df, len(searches) * (num_bins + 1), "bins")
    return histograms.sort_by(
        [("group", "ascending"), ("low", "ascending")]
    ).to_pylist()
