"""Upsert updated records into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import all_of
from tarmac.operators.groups import top_n_per_group
from tarmac.operators.joins import join_lookup


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Replace all rows of a key with its latest update by `order_cols`, inserting new keys.

    Both DataFrames must have the same columns. Rows that were never updated have null `order_cols`.
    Previously updated rows are ranked together with the new updates, so stale updates are ignored.
    """
    is_original = all_of(F.col(name).isNull() for name in order_cols)
    candidates = target_df.filter(~is_original).unionByName(updates_df)
    latest_df = top_n_per_group(
        candidates, keys, [F.desc(name) for name in order_cols], 1
    ).drop("place")
    updated_keys = updates_df.select(*keys).distinct()
    return join_lookup(
        target_df.filter(is_original), updated_keys, keys, "left_anti"
    ).unionByName(latest_df)
