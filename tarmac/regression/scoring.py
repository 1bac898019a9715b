"""Save, load, score and evaluate models stored as rows of `term` and `coef`."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.joins import join_lookup
from tarmac.regression.design import Design
from tarmac.runtime import create_local_df, get_task_slots
from tarmac.sources.folders import write_parquet

log = logging.getLogger(__name__)

_MODELS_PER_BLOCK = 1024

_MODEL_SCHEMA = "term string, coef double"


def save_model(
    spark: SparkSession, design: Design, coefs: Sequence[float], path: str
) -> None:
    write_parquet(
        create_local_df(spark, zip(design.names, coefs), _MODEL_SCHEMA).coalesce(1),
        path,
    )


def load_model(spark: SparkSession, design: Design, path: str) -> list[float]:
    return collect_coefficients(spark.read.schema(_MODEL_SCHEMA).parquet(path), design)


def collect_coefficients(model: DataFrame, design: Design) -> list[float]:
    """Collect coefficients in design order. Missing terms default to 0 and extra terms are ignored."""
    names = design.names
    matched_rows = (
        model.filter(F.col("term").isin(names))
        .select("term", "coef")
        .take(len(names) + 1)
    )
    coefs_by_term = dict(matched_rows)
    if len(coefs_by_term) < len(matched_rows):
        raise ValueError("the model has a term twice")
    if not coefs_by_term:
        log.warning(
            "the model has none of the terms %s, so it predicts 0", ", ".join(names)
        )
    return [coefs_by_term.get(name, 0.0) for name in names]


def score(df: DataFrame, design: Design, coefs: Sequence[float] | Column) -> DataFrame:
    """Add `fitted` and `residual` columns, which are null where a required input is missing."""
    scored_df = df.withColumn("fitted", design.predict(coefs))
    return scored_df.withColumn("residual", F.col(design.response) - F.col("fitted"))


def frequency_weighted_mean(value: Column) -> Column:
    """Return an aggregate for the mean of `value`, weighted by the `copies` column."""
    return F.try_divide(F.sum(value * F.col("copies")), F.sum("copies"))


def compare_models(
    df: DataFrame, design: Design, models: DataFrame, model_col: str
) -> DataFrame:
    """Compute `n`, `bias`, `mae` and `rmse` for each model, identified by `model_col`.

    The table is scanned once to get its distinct rows. These are replicated and joined to each
    block of models, so any number of models is supported.
    """
    n_blocks = math.ceil(models.count() / _MODELS_PER_BLOCK / len(design.terms)) or 1
    coef_exprs = [
        F.max(F.when(F.col("term") == term, F.col("coef"))) for term in design.names
    ]
    coefs = F.array(*[F.coalesce(expr, F.lit(0.0)) for expr in coef_exprs]).alias(
        "_coefs"
    )
    coefs_df = models.groupBy(F.col(model_col).alias("_model")).agg(coefs)
    coefs_df = coefs_df.withColumn("_block", F.pmod(F.hash("_model"), F.lit(n_blocks)))

    patterns = design.patterns(df).repartition(get_task_slots(df.sparkSession))
    replicated_df = patterns.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    scored_df = score(
        join_lookup(replicated_df, coefs_df, ["_block"], "inner"),
        design,
        F.col("_coefs"),
    )
    # Zero-weight placeholder rows keep every model in the result even if the table is empty.
    placeholder_df = models.select(model_col, F.lit(0), F.lit(0.0))
    residual = F.col("residual")
    return (
        scored_df.select(F.col("_model").alias(model_col), "copies", "residual")
        .union(placeholder_df)
        .groupBy(model_col)
        .agg(
            F.sum("copies").alias("n"),
            frequency_weighted_mean(residual).alias("bias"),
            frequency_weighted_mean(F.abs(residual)).alias("mae"),
            F.sqrt(frequency_weighted_mean(residual * residual)).alias("rmse"),
        )
    )
