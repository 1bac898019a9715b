"""Element-wise aggregations over a column of variable-length vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import finite_or_null


def explode_vector(df: DataFrame, column: str) -> DataFrame:
    """Return one row per element, with its zero-based `pos` and `value` (null if not finite)."""
    exploded = df.select(F.posexplode(column).alias("pos", "value"))
    return exploded.withColumn("value", finite_or_null(F.col("value").cast("double")))


def sum_vectors(df: DataFrame, column: str) -> DataFrame:
    """Compute the count `n`, `total` and `sum_squares` of the finite elements at each position."""
    value = F.col("value")
    return (
        explode_vector(df, column)
        .groupBy("pos")
        .agg(
            F.count(value).alias("n"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("sum_squares"),
        )
    )
