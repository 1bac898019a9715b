"""Small test corpora. All languages, documents and low-quality samples are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.runtime import create_local_df

SYLLABLES = {
    "ka": "ka ki ko ma mi no ta to su ra".split(),
    "th": "the ing and er st ou wh ly ed sh".split(),
    "ру": "ро ст ни ка во ен ли ще ый мо".split(),
}
DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", "int64"), ("text", "string"), ("lang", "string"), ("source", "string")]
)

# Names that the operators use for their temporary and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "ID2",
        "row",
        "row_key",
        "fields",
        "key",
        "keys",
        "weight",
        "count",
        "first",
        "a.b",
    ),
    *(
        "node",
        "digest",
        "ids",
        "chunk",
        "vector",
        "score",
        "rank",
        "Rate",
        "copy",
        "shard",
        "slot",
    ),
    *("log_weight", "selected", "_salt", "_lookup_source", "class_id", "label"),
)


def generate_prose(seed: int, n_words: int = 80, language: str = "th") -> str:
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def make_uppercase_spam(text: str) -> str:
    return "!! ".join(text.upper().split())


def make_repetitive_text(text: str) -> str:
    return " ".join(word for word in text.split()[:8] for _ in range(10))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    names = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def create_texts_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def write_corpus(folder: Path, docs: list[tuple], labels: list[tuple] = ()) -> str:
    """Write documents and their quality labels to a data folder and return its path."""
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    }
    for (name, schema), rows in zip(schemas.items(), (docs, labels)):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
