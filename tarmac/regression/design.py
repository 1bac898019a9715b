"""The terms of a linear model, and how they are computed from a table's columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import all_of

INTERCEPT = "intercept"


class Term(NamedTuple):
    """A model term: its short name, its source column and, for an indicator, its factor level."""

    name: str
    predictor: str
    level: str = ""


@dataclass(frozen=True)
class Numeric:
    """A numeric predictor, scaled by dividing it by `unit`."""

    column: str
    unit: float = 1.0


@dataclass(frozen=True)
class Factor:
    """A categorical predictor, dummy-encoded with its first level as the baseline."""

    column: str
    levels: tuple = ()
    prefix: str | None = None

    @property
    def terms(self) -> list[Term]:
        prefix = self.prefix or self.column
        return [
            Term(f"{prefix}_{level}", self.column, str(level))
            for level in self.levels[1:]
        ]

    def position(self) -> Column:
        """Return the index of a row's level: 0 for the baseline, null for an undeclared level."""
        position = F.array_position(F.lit(list(self.levels)), F.col(self.column))
        return (F.nullif(position, F.lit(0)) - 1).cast("int")

    def checked_position(self) -> Column:
        """Like `position`, but an undeclared level fails the job."""
        error_message = F.concat(
            F.lit(f"undeclared level of {self.column}: "), F.col(self.column)
        )
        return F.coalesce(self.position(), F.raise_error(error_message))

    def positions_of(self, levels: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Like `checked_position`, for levels in an Arrow array."""
        positions = pc.index_in(levels, pa.array(self.levels, levels.type))
        if positions.null_count:
            undeclared_level = levels.filter(positions.is_null())[0]
            raise ValueError(f"undeclared level of {self.column}: {undeclared_level}")
        return np.asarray(positions)


@dataclass(frozen=True)
class Design:
    """A model specification. Terms are ordered as intercept, numeric predictors, indicators."""

    response: str
    numeric: tuple[Numeric, ...] = ()
    factors: tuple[Factor, ...] = ()

    @property
    def terms(self) -> list[Term]:
        slopes = [Term(numeric.column, numeric.column) for numeric in self.numeric]
        indicators = [term for factor in self.factors for term in factor.terms]
        return [Term(INTERCEPT, INTERCEPT), *slopes, *indicators]

    @property
    def names(self) -> list[str]:
        return [term.name for term in self.terms]

    @property
    def units(self) -> np.ndarray:
        """The divisor used to scale each term's raw value."""
        units = np.ones(len(self.terms))
        units[1 : 1 + len(self.numeric)] = [numeric.unit for numeric in self.numeric]
        return units

    @property
    def columns(self) -> list[str]:
        """The model's input columns, with the response last."""
        return [
            *(predictor.column for predictor in (*self.numeric, *self.factors)),
            self.response,
        ]

    @property
    def factor_columns(self) -> list[str]:
        return [factor.column for factor in self.factors]

    def factor_offsets(self) -> list[int]:
        """Return the offset that maps each factor's level positions to term indices."""
        sizes = [len(self.numeric), *(len(factor.terms) for factor in self.factors)]
        return np.cumsum(sizes)[:-1].tolist()

    def complete(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any model column."""
        return df.filter(all_of(F.col(name).isNotNull() for name in self.columns))

    def patterns(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Group complete rows by `keys` and the model columns, with the row count as `copies`.

        For low-cardinality measures such as minutes and miles, the number of groups plateaus as
        the data grows.
        """
        columns = dict.fromkeys([*keys, *self.columns])
        return self.complete(df).groupBy(*columns).agg(F.count("*").alias("copies"))

    def raw_values(self) -> list[Column]:
        """Return each term's unscaled value, followed by the response."""
        values = [F.lit(1), *(F.col(numeric.column) for numeric in self.numeric)]
        for factor in self.factors:
            position = factor.checked_position()
            values += [position == index for index in range(1, len(factor.levels))]
        return [value.cast("double") for value in (*values, F.col(self.response))]

    def matrix(self, df: DataFrame) -> DataFrame:
        """Build the design matrix (`x0`, `x1`, ...) and response (`y`) from the complete rows."""
        *values, response = self.raw_values()
        units = self.units.tolist()
        terms = [
            (value / units[index]).alias(f"x{index}")
            for index, value in enumerate(values)
        ]
        return self.complete(df).select(*terms, response.alias("y"))

    def predict(self, coefs: Sequence[float] | Column) -> Column:
        """Return the linear prediction, or null for a missing value or an undeclared level.

        `coefs` must be in term order, as a sequence of numbers or an array column.
        """
        if not isinstance(coefs, Column):
            coefs = F.lit(np.asarray(coefs, dtype=float))
        prediction = F.get(coefs, 0)
        for index, numeric in enumerate(self.numeric, 1):
            prediction += F.get(coefs, index) * (
                F.col(numeric.column) / float(numeric.unit)
            )
        for factor, offset in zip(self.factors, self.factor_offsets()):
            position = factor.position()
            prediction += F.when(position == 0, 0.0).otherwise(
                F.get(coefs, position + offset)
            )
        return prediction
