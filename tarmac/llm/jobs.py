"""Corpus processing jobs: functions of `(spark, source)` that read tables from a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bit_slices import build_bit_slices, search_bit_slices
from tarmac.llm.columns import text_or_empty
from tarmac.llm.importance import fit_log_ratios, gumbel_top_k, with_importance_weights
from tarmac.llm.kd_shards import fit_kd_tree, with_slots
from tarmac.llm.language import fit_language_model, identify_language
from tarmac.llm.main_text import (
    build_synthetic_pages,
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from tarmac.llm.mixing import mix_sources, compute_repetition_rates
from tarmac.llm.near_duplicates import cluster_near_duplicates
from tarmac.llm.piece_scan import PieceTokenizer
from tarmac.llm.prefix_forest import build_forest, search_forest
from tarmac.llm.sampling import bounded_sample
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.runtime import checkpoint, make_scratch_path
from tarmac.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR, or pass the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def filter_high_quality_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> DataFrame:
    """Return the documents for up to `max_rows` labels with quality 1, broadcasting only ids."""
    high_quality_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    sampled_ids = bounded_sample(high_quality_ids, max_rows, ["doc_id"], seed=0)
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def token_plane_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as compressed planes and return a manifest of the files.

    Each row has a document's `start` offset in the token stream, `n_tokens` including the
    end-of-document token (id 2), and the CRC-32 of its ids as little-endian 32-bit integers.
    """
    output = output or make_scratch_path(spark, "token-planes")
    vocab_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    docs = read_table(spark, source, "documents")
    write_token_files(docs, output, vocab_path, end_id=2, by_word=True, fold_words=True)
    tokens_df = read_token_files(spark, output, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def forest_neighbours(
    spark: SparkSession,
    source: str,
    k: int = 10,
    every: int = 100,
    recall: float = 0.95,
) -> DataFrame:
    """Find the `k` Euclidean nearest neighbours of embeddings whose id is a multiple of `every`."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    return search_forest(build_forest(embeddings), queries, k, recall=recall)


def poisson_source_mix(
    spark: SparkSession,
    source: str,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return a shuffled corpus with each source's byte share rebalanced by temperature sampling."""
    docs = read_table(spark, source, "documents")
    rates = compute_repetition_rates(docs, temperature=temperature, epochs=epochs)
    return mix_sources(docs, rates, seed=seed)


def sentence_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    tokenizer = PieceTokenizer(
        spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded_df = tokenizer.encode(read_table(spark, source, "documents"), verify=True)
    return encoded_df.withColumn("n_tokens", F.size("ids"))


def codeword_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training by a hash of the id.

    Documents with a null id are always `held_out`.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).drop("text", "lang")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def kd_tree_shards(spark: SparkSession, source: str, shards: int = 24) -> DataFrame:
    """Partition documents by language, source and length into shards of equal byte size.

    A document's size is its UTF-8 byte length plus 8, and `slot` is its index within the shard,
    ordered by id. The balancing criterion (`law`) is `bytes`. This layout gives no guarantees about
    growth, so `grown_shard` is null.
    """
    text = text_or_empty("text")
    size = (F.octet_length(text).cast("long") + 8).alias("size")
    docs = read_table(spark, source, "documents")
    docs = checkpoint(
        docs.select("doc_id", "lang", "source", size, F.crc32(text).alias("crc"))
    )
    dimensions = {
        "lang": F.col("lang"),
        "source": F.col("source"),
        "length": F.log("size"),
    }
    tree = fit_kd_tree(
        docs, dimensions, F.col("size"), ["doc_id", "crc"], shards=shards
    )
    return with_slots(
        tree.assign(docs).drop("lang", "source"), ["doc_id", "crc"]
    ).select(
        "doc_id",
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def importance_resampling(
    spark: SparkSession, source: str, k: int | None = None
) -> DataFrame:
    """Weight documents by similarity to those labelled high quality and flag a sample of `k`."""
    docs = read_table(spark, source, "documents")
    log_ratios = fit_log_ratios(
        filter_high_quality_documents(docs, read_table(spark, source, "labels")), docs
    )
    weighted_df = with_importance_weights(docs, log_ratios).select(
        "doc_id", "log_weight", "gumbel_key"
    )
    return gumbel_top_k(checkpoint(weighted_df), k)


def bit_sliced_top_k(
    spark: SparkSession, source: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top `k` quantised inner products of embeddings whose id is a multiple of `every`."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    return search_bit_slices(build_bit_slices(embeddings), queries, k)


def page_main_texts(
    spark: SparkSession, source: str, own_pages: int = 100
) -> DataFrame:
    """Extract the main text of every page.

    The model is trained on the built-in synthetic pages plus a sample of up to `own_pages` input
    pages. Sampled pages are only used if their markup identifies the article.
    """
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    labelled_df = label_by_markup(bounded_sample(pages, own_pages, ["page_id"], seed=0))
    model = fit_content_model(build_synthetic_pages(spark).union(labelled_df))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, model).select("page_id", "url", "text", n_chars)
