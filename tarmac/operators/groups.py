"""Grouped aggregation, top-N per group, and formatting group values as delimited strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import hash_keys
from tarmac.functions.fields import label
from tarmac.runtime import get_shuffle_partitions

_MAX_TEXT_BYTES = 2**31 - 2**10

_KEY_BUCKETS = 256
_DISTINCT_ERROR = 0.1


def sort_aggregate(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute sort-based aggregates, such as collected lists and sketches."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(hash_keys(keys).alias("_hash"), *keys)
        .agg(*agg_exprs)
        .drop("_hash")
    )


def should_pre_aggregate(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Column:
    """Return a predicate for the keys to pre-aggregate on `columns` before partitioning by key.

    Pre-aggregation adds a shuffle, so it only pays off for heavily duplicated rows or skewed keys.
    A single scan estimates both over a fixed number of key hash buckets. The predicate is never
    null and has the same value for all rows of a key.
    """
    # Spark can group by map columns but cannot hash them.
    dtypes = zip(columns, rows.select(*columns).dtypes)
    hashable_cols = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, (_, dtype) in dtypes
    ]
    bucket = F.pmod(hash_keys(keys), _KEY_BUCKETS)
    row_hash = F.xxhash64(hash_keys(keys), *hashable_cols)
    partition_row_hash = F.xxhash64(row_hash, F.spark_partition_id())
    hashes_df = rows.select(
        bucket.alias("bucket"),
        row_hash.alias("row"),
        partition_row_hash.alias("in_task"),
    )
    # The first shuffle would move each partition's distinct rows, the second globally distinct rows.
    n_local, n_global = (
        F.approx_count_distinct(name, _DISTINCT_ERROR) for name in ("in_task", "row")
    )
    bucket_stats = (
        hashes_df.groupBy("bucket").agg(F.count("*"), n_local + n_global).collect()
    )

    total_rows = sum(n for _, n, _ in bucket_stats)
    max_rows_per_key = total_rows / max(
        _KEY_BUCKETS, get_shuffle_partitions(rows.sparkSession)
    )
    skew_threshold = total_rows / _KEY_BUCKETS + max_rows_per_key
    selected_ids = [
        bucket_id
        for bucket_id, n, n_shuffled in bucket_stats
        if n_shuffled < n or n > skew_threshold
    ]
    # If most buckets qualify, pre-aggregate all of them; the rest do not justify a separate scan.
    return (
        F.lit(True)
        if len(selected_ids) > len(bucket_stats) / 2
        else bucket.isin(selected_ids)
    )


def max_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the maximum of each measure, with one row per combination of `keys` and `order_by`.

    The output is partitioned by `keys` and sorted, so a downstream window needs no extra shuffle.
    """
    group_cols = [*keys, *order_by]
    needs_pre_agg = should_pre_aggregate(rows, keys, order_by)
    pre_agg_df = (
        rows.filter(needs_pre_agg).groupBy(*group_cols).agg(*map(F.max, measures))
    )
    shuffled_df = (
        rows.filter(~needs_pre_agg)
        .select(*group_cols, *measures)
        .union(pre_agg_df)
        .repartition(*keys)
    )

    # An aggregate here would add hash tables on top of the sort the downstream window needs anyway.
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_exprs = [F.max(name).over(unbounded_window).alias(name) for name in measures]
    ranked_df = shuffled_df.select(
        *group_cols, *max_exprs, F.row_number().over(window).alias("_copy")
    )
    return ranked_df.filter(F.col("_copy") == 1).drop("_copy")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key, sorted by `order_by` and ranked from 1 in `place`.

    Each input partition is first reduced to its own top rows per key, so no single task receives
    an entire large group. For small limits, Spark does this automatically before the shuffle.
    """
    if count < 1:
        raise ValueError("count must be at least 1")

    def take_top_n(candidates_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(hash_keys(group_cols), *group_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("place", rank).filter(F.col("place") <= count)

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id_df = rows.withColumn("_task", F.spark_partition_id())
        rows = take_top_n(with_partition_id_df, [*keys, "_task"]).drop("_task", "place")
    return take_top_n(rows, keys)


def list_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's row count `n` and sorted `columns` tuples as `values`, e.g. `NA:3,7:1,7:1`.

    Duplicate tuples are shuffled as one row with a count and expanded only in the output string.
    That string grows with the group and is subject to Spark's 2 GB limit per value; use
    `paginate_values` for larger groups.
    """
    return _format_value_lists(_runs(rows, keys, columns), keys, columns)


def paginate_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], page_size: int
) -> DataFrame:
    """Like `list_values`, but split each list into pages of `page_size` tuples, numbered from 0.

    The pages of a large group are built in different tasks, so group size is unlimited.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    window = Window.partitionBy(hash_keys(keys), *keys).orderBy(*columns)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end, page = F.col("_end"), F.col("page")
    start = end - F.col("_copies")
    pages = F.sequence(F.floor(start / page_size), F.floor((end - 1) / page_size))
    count_on_page = F.least(end, (page + 1) * page_size) - F.greatest(
        start, page * page_size
    )
    counts_df = (
        _runs(rows, keys, columns)
        .withColumn("_end", F.sum("_copies").over(cumulative_window))
        .withColumn("page", F.explode(pages))
        .withColumn("_copies", count_on_page)
        .repartition(*keys, "page")
    )
    return _format_value_lists(counts_df, [*keys, "page"], columns)


def _runs(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, *columns).agg(F.count("*").alias("_copies"))


def _format_value_lists(
    counts_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    def expand_run(run: Column) -> Column:
        text = label([run[name] for name in columns], ":")
        n_duplicates = run["_copies"] - 1
        suffix = F.repeat(F.concat(F.lit(","), text), n_duplicates.cast("int"))
        return F.when(n_duplicates == 0, text).otherwise(F.concat(text, suffix))

    sorted_runs = F.sort_array(F.collect_list(F.struct(*columns, "_copies")))
    joined_text = F.array_join(F.transform(sorted_runs, expand_run), ",")
    values = F.when(F.sum("_bytes") <= _MAX_TEXT_BYTES, joined_text).otherwise(
        F.raise_error(
            "a group's values exceed 2 GB of text; list them in pages instead"
        )
    )
    sized_df = counts_df.withColumn(
        "_bytes", F.col("_copies") * (F.octet_length(label(columns, ":")) + 1)
    )
    return sort_aggregate(sized_df, keys, n=F.sum("_copies"), values=values)
