"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Every stage except the last preserves the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.importance import fit_log_ratios, resample
from tarmac.llm.jobs import (
    PIECE_MODEL,
    filter_high_quality_documents,
    resolve_tokenizer_path,
)
from tarmac.llm.language import fit_language_model, filter_by_language
from tarmac.llm.mixing import mix_sources, compute_repetition_rates
from tarmac.llm.near_duplicates import drop_near_duplicates
from tarmac.llm.piece_scan import PieceTokenizer
from tarmac.runtime import make_scratch_path
from tarmac.sources.folders import write_parquet
from tarmac.sources.tables import read_table


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no identifiable language.

    The model is trained on the `lang` column of `docs`. If no document is labelled, every document
    containing a letter is kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards the high-quality documents in `labels`; keep all rows if there are none."""
    target_df = filter_high_quality_documents(docs, read_table(spark, sf_dir, "labels"))
    return resample(docs, fit_log_ratios(target_df, docs))


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and identical or near-identical texts, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to weight each source by the square root of its byte size.

    Copies keep the original document id. A null source is treated as a source of its own.
    """
    return mix_sources(docs, compute_repetition_rates(docs), details=False)


def tokenising_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and SentencePiece `ids` for each row; null text has no tokens.

    The few texts large enough to be split across tasks appear last in the output.
    """
    encoded_df = PieceTokenizer(spark, resolve_tokenizer_path(PIECE_MODEL)).encode(docs)
    return encoded_df.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", language_stage),
    ("quality", quality_stage),
    ("near_duplicates", near_duplicate_stage),
    ("mixing", mixing_stage),
    ("sentencepiece", tokenising_stage),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet under `output_dir` (by default a new shared scratch
    path) and read back for the next stage, so losing an executor recomputes at most part of one
    stage. Empty input produces empty output at every stage.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        docs = write_parquet(
            stage(spark, docs, sf_dir), f"{output_dir}/{stage_number}-{name}"
        )
    return docs
