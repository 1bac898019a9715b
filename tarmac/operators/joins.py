"""Skew-resistant joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType

from tarmac.functions.columns import all_of
from tarmac.runtime import checkpoint, observe, get_task_slots

MAX_BROADCAST_BYTES = 32 * 2**20

_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_FRACTION = 0.001


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per join key, using null-safe equality.

    The lookup is materialised once and its size estimated. If small enough, it is broadcast to
    avoid shuffling `df`. Otherwise both sides are shuffled, with hot keys salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    lookup_df, metrics = observe(
        lookup_df, size=F.sum(_estimate_row_bytes(lookup_df.schema))
    )
    lookup_df = checkpoint(lookup_df)
    if metrics["size"] <= max_broadcast_bytes:
        return _null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Return an upper bound on a row's in-memory size: 8 bytes per field plus padded contents."""
    fixed_width_types = (NumericType, BooleanType, DateType)
    lengths = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    return sum(lengths, F.lit(8 * (1 + len(schema) + len(lengths))).cast("long"))


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for each salt value.

    Sampling is only used to detect hot keys; every row is joined. The salt is derived from the
    partition id rather than the row contents, so exact duplicates are distributed too.
    """
    n_salts = get_task_slots(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    key_counts_df = (
        df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("_hot"))
        .count()
    )
    hot_keys_df = checkpoint(
        key_counts_df.orderBy(F.desc("count"), "_hot")
        .limit(_MAX_HOT_KEYS)
        .select("_hot")
    )
    is_hot = F.col("_hot").isNotNull()

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = input_df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hot"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hot")

    salted_df = add_salt(
        df, F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    replicated_df = add_salt(
        lookup_df,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return _null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
