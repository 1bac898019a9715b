"""Select documents that resemble a target corpus using importance resampling.

Two generative models over hashed unigrams and bigrams are fitted, one on target text and one on raw
text. A document's weight is its likelihood ratio under the two models. The k documents with the
highest log weight plus Gumbel noise form a weighted sample without replacement (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).

The original method compares fixed-length passages, so each document's log ratio is computed over
its full text and normalised to that length. Otherwise, even a slight per-token penalty would rank
a long document below low-quality text.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import uniform
from tarmac.llm.batches import slice_by_bytes
from tarmac.llm.columns import text_or_empty
from tarmac.llm.hashing import GOLDEN_RATIO_64, mix64, words_and_signs
from tarmac.llm.selection import CutSearch, find_weighted_cuts
from tarmac.runtime import checkpoint, collect_bounded, run_concurrently

PASSAGE_TOKENS = 256

# Log weight at which tokens are half as likely under the target model as under the raw model.
PLAUSIBLE_LOG_WEIGHT = PASSAGE_TOKENS * math.log(0.5)

_BUCKET_BITS = 16
_SLICE_BYTES = 2**19
_TEXT_START, _SAME_AGAIN = mix64(np.array([1, 2], np.uint64))

# Log ratios are rounded to multiples of this step so that sums are exact in any order.
_QUANTISATION_STEP = 2.0**-20


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    *,
    smoothing: float = 5.0,
    text_column: str = "text",
) -> np.ndarray:
    """Compute log(target probability / raw probability) per n-gram bucket from all input texts.

    Tokens are case-sensitive words and runs of punctuation. A token equal to its predecessor is
    replaced by a special token, so repetition is detected even for unseen words. `smoothing` is
    added to each numerator and denominator, which shrinks the ratios of rare buckets towards 1.

    Null texts are treated as empty, and duplicate rows are all counted. If either input has no
    tokens, all ratios are 1. Each task emits a single array of counts of bounded size.
    """
    if not smoothing > 0:
        raise ValueError("smoothing must be positive")
    target_counts, raw_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: _count_ngram_buckets(target_df, text_column),
        lambda: _count_ngram_buckets(raw_df, text_column),
    )
    expected = (
        raw_counts * (target_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else target_counts
    )
    return (
        np.round(
            np.log((target_counts + smoothing) / (expected + smoothing))
            / _QUANTISATION_STEP
        )
        * _QUANTISATION_STEP
    )


def with_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `log_weight` (the log ratio normalised to passage length) and `gumbel_key`.

    Null or empty text has log weight 0. The Gumbel noise comes from a hash of the seed, id and
    text, including nulls, so it is identical across runs and for duplicate rows.
    """

    @F.arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        means = [np.empty(0)]
        for unigrams, bigrams, offsets in _iter_ngram_buckets(texts):
            prefix_sums = np.cumsum(
                log_ratios.take(unigrams) + log_ratios.take(bigrams)
            )
            sums = np.diff(np.concatenate([[0.0], prefix_sums])[offsets])
            means.append(sums / np.maximum(np.diff(offsets), 1))
        return pa.array(PASSAGE_TOKENS * np.concatenate(means))

    uniform_draw = F.greatest(uniform([id_column, text_column], seed), F.lit(2.0**-54))
    weighted_df = docs.withColumn(
        "log_weight", compute_log_weights(text_or_empty(text_column))
    )
    return weighted_df.withColumn(
        "gumbel_key", F.col("log_weight") - F.log(-F.log(uniform_draw))
    )


def gumbel_top_k(weighted_df: DataFrame, k: int | None = None) -> DataFrame:
    """Add or replace `selected`, which flags the `k` rows with the highest `gumbel_key`.

    `k` defaults to the number of documents at or above `PLAUSIBLE_LOG_WEIGHT`, so most of a
    high-quality corpus is retained. Rows with equal keys (duplicates) are included or excluded
    together, whichever gives a count closer to `k`. If there are fewer than `k` rows, all are
    selected. The k-th key is found using histograms, so no documents are shuffled.
    """
    if k is not None and k < 0:
        raise ValueError("k must not be negative")
    is_plausible = F.col("log_weight") >= PLAUSIBLE_LOG_WEIGHT
    keys_df = weighted_df.select(F.lit(0), "gumbel_key", F.lit(1), is_plausible)
    keys_df = checkpoint(keys_df.toDF("group", "key", "weight", "plausible"))
    stats_df = keys_df.agg(
        F.count("*"), F.count_if("plausible"), F.min("key"), F.max("key")
    )
    n_rows, n_plausible, min_key, max_key = stats_df.first()
    n_excluded = n_rows - (n_plausible if k is None else k)
    threshold = -math.inf
    if n_excluded > 0:
        threshold = find_weighted_cuts(
            keys_df, {0: CutSearch(min_key, max_key, n_excluded)}
        )[0]
    return weighted_df.withColumn("selected", F.col("gumbel_key") >= threshold)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int | None = None,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows selected by `gumbel_top_k`, with only their original columns, unchanged."""
    nested_df = docs.select(F.struct("*"), id_column, text_column).toDF(
        "row", "doc_id", "text"
    )
    flagged_df = gumbel_top_k(
        with_importance_weights(nested_df, log_ratios, seed=seed), k
    )
    return flagged_df.filter("selected").select("row.*")


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-token unigram and bigram buckets, plus text offsets, for each slice of texts."""
    shift = np.uint64(64 - _BUCKET_BITS)
    for batch_slice in slice_by_bytes(texts, _SLICE_BYTES):
        tokens, offsets = words_and_signs(texts[batch_slice])
        prev_tokens = np.concatenate([[_TEXT_START], tokens])
        prev_tokens[offsets] = _TEXT_START
        repeats = np.flatnonzero(tokens == prev_tokens[:-1])
        tokens[repeats] = prev_tokens[repeats] = _SAME_AGAIN
        bigram_hashes = mix64(prev_tokens[:-1] * GOLDEN_RATIO_64 + tokens)
        yield (tokens >> shift).view(np.int64), (bigram_hashes >> shift).view(
            np.int64
        ), offsets


def _count_ngram_buckets(docs: DataFrame, text_column: str) -> np.ndarray:
    n_buckets = 2**_BUCKET_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for unigrams, bigrams, _ in _iter_ngram_buckets(batch.column(0)):
                counts += np.bincount(
                    np.concatenate([unigrams, bigrams]), minlength=n_buckets
                )
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": non_empty, "n": counts[non_empty]})

    partial_counts_df = docs.select(text_or_empty(text_column)).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = collect_bounded(
        partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")),
        n_buckets,
        "buckets",
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), minlength=n_buckets
    )
