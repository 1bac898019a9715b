"""Sparse cross-products, for designs whose factors have too many levels for a dense matrix.

Terms are grouped into numbered *blocks*: the intercept, each numeric column, each factor, and
finally the response. A term is labelled `<block>:<level>`; the level is empty for non-factor terms.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.regression.design import Design
from tarmac.regression.products import build_measure_aggregates, get_sum_column_name
from tarmac.runtime import checkpoint

LABELLED_COEFS_SCHEMA = "label string, coef double"


class SparseCrossProducts(NamedTuple):
    """A cross-product matrix in coordinate format.

    `entries` has the term labels `left` and `right` and a `value`, with left block <= right block.
    Summing `value` over all rows with the same label pair gives those terms' cross-product.
    `widest` is the block number of the highest-cardinality factor.
    """

    entries: DataFrame
    widest: int


class _Block(NamedTuple):
    """A block of terms: its number, the index of the measure it sums, and its unit or factor."""

    number: int
    measure: int
    unit: float = 1.0
    factor: str | None = None


def compute_sparse_products(
    df: DataFrame, design: Design, factor_groups: Sequence[Sequence[str]] = ()
) -> SparseCrossProducts:
    """Compute the non-zero cross-products in a single scan.

    Levels are inferred from the data. Nulls and each factor's baseline (smallest) level get no
    indicator. `factor_groups` is a performance hint: sets of factors with low combined cardinality,
    which are aggregated together instead of pairwise.
    """
    if not design.factors:
        raise ValueError("the design has no factor")
    factors = design.factor_columns
    blocks = _blocks(design)
    grouping_sets = _build_grouping_sets(factors, factor_groups)
    non_null_df = df.dropna(
        subset=[name for name in design.columns if name not in factors]
    )
    weighted_df, aggregates = build_measure_aggregates(non_null_df, design)
    grouped = weighted_df.groupingSets(grouping_sets, *factors)
    cells = checkpoint(grouped.agg(F.grouping_id().alias("_set"), *aggregates))

    baselines, cardinalities = cells.agg(
        F.array(*[F.min(name).cast("string") for name in factors]),
        F.array(*[F.approx_count_distinct(name, 0.2) for name in factors]),
    ).first()
    entries = _cells_to_entries(
        cells, blocks, grouping_sets, dict(zip(factors, baselines))
    )
    widest_factor = factors[cardinalities.index(max(cardinalities))]
    return SparseCrossProducts(
        entries, next(block.number for block in blocks if block.factor == widest_factor)
    )


def decode_term_labels(coefs: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Convert (`label`, `coef`) rows to (`predictor`, `level`, `coef`) rows."""
    block, level = (F.split("label", ":", 2)[part] for part in (0, 1))
    predictor = F.lit(list(predictors))[block.cast("int")]
    return coefs.select(predictor.alias("predictor"), level.alias("level"), "coef")


def _blocks(design: Design) -> list[_Block]:
    blocks = [_Block(0, measure=0)]
    for measure, numeric in enumerate(design.numeric, 1):
        blocks.append(_Block(len(blocks), measure, unit=numeric.unit))
    for name in design.factor_columns:
        blocks.append(_Block(len(blocks), measure=0, factor=name))
    return [*blocks, _Block(len(blocks), measure=len(design.numeric) + 1)]


def _build_grouping_sets(
    factors: list[str], factor_groups: Sequence[Sequence[str]]
) -> list[list[str]]:
    """Build distinct grouping sets that cover every pair of factors."""
    grouping_sets = []
    for members in (
        *filter(None, factor_groups),
        *combinations(factors, min(2, len(factors))),
    ):
        if not any(set(members) <= set(existing) for existing in grouping_sets):
            grouping_sets.append(list(members))
    return grouping_sets


def _cells_to_entries(
    cells: DataFrame,
    blocks: list[_Block],
    grouping_sets: list[list[str]],
    baselines: dict[str, str],
) -> DataFrame:
    """Explode cells into matrix entries, using the first grouping set covering each block pair."""

    def build_label(block: _Block) -> Column:
        level = F.lit("")
        if block.factor:
            level = F.nullif(
                F.col(block.factor).cast("string"), F.lit(baselines[block.factor])
            )
        return F.concat(F.lit(f"{block.number}:"), level)

    # Build a literal array of (left block, right block, sum index, unit) for each grouping set.
    sum_columns = [name for name in cells.columns if name not in ("_set", *baselines)]
    pairs_by_set: dict[int, list[str]] = {}
    for left, right in combinations_with_replacement(blocks, 2):
        covering_set = next(
            members
            for members in grouping_sets
            if {left.factor, right.factor} <= {None, *members}
        )
        grouping_id = int(
            "".join("0" if name in covering_set else "1" for name in baselines), 2
        )
        sum_index = sum_columns.index(get_sum_column_name(left.measure, right.measure))
        pair = f"struct({left.number}, {right.number}, {sum_index}, {left.unit * right.unit}D)"
        pairs_by_set.setdefault(grouping_id, []).append(pair)
    cases = [
        f"WHEN {key} THEN array({', '.join(pairs)})"
        for key, pairs in pairs_by_set.items()
    ]
    return (
        cells.withColumns(
            {
                "labels": F.array(*map(build_label, blocks)),
                "sums": F.array(*sum_columns),
            }
        )
        .selectExpr(
            "labels",
            "sums",
            f"inline(CASE _set {' '.join(cases)} END) AS (a, b, s, unit)",
        )
        .selectExpr(
            "labels[a] AS left", "labels[b] AS right", "sums[s] / unit AS value"
        )
        .dropna(subset=["left", "right"])
    )
