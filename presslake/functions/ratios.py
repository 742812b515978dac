"""Rounded ratios of integers.

A binary float cannot represent a value such as 1.005 exactly, so a float quotient rounds some
ties incorrectly. These helpers divide in decimal arithmetic, to 19 places, and cast to double
only after rounding. A ratio is null if an operand is null or the divisor is 0.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, count, lit, try_divide, when

from presslake.functions.columns import ColumnOrName, as_column

_INTEGRAL_DECIMAL_TYPE = "decimal(19, 0)"


def _decimal_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    return try_divide(
        as_column(dividend).cast(_INTEGRAL_DECIMAL_TYPE),
        as_column(divisor).cast(_INTEGRAL_DECIMAL_TYPE),
    )


@dataclass(frozen=True)
class Rounding:
    """Ratio calculations that share a rounding mode."""

    rule: Callable[[Column, int], Column]

    def ratio(
        self, dividend: ColumnOrName, divisor: ColumnOrName, scale: int
    ) -> Column:
        """Return ``dividend / divisor`` rounded to ``scale`` decimal places."""
        return self.rule(_decimal_divide(dividend, divisor), scale).cast("double")

    def whole(self, dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
        """Return ``dividend / divisor`` rounded to the nearest bigint."""
        return self.rule(_decimal_divide(dividend, divisor), 0).cast("bigint")

    def percent(self, part: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
        """Return ``part`` as a percentage of ``total``, rounded to ``scale`` decimal places."""
        return (self.rule(_decimal_divide(part, total), scale + 2) * 100).cast("double")

    def mean(self, col: ColumnOrName, scale: int) -> Column:
        """Return the mean of a group's non-null values, rounded to ``scale`` decimal places."""
        return self.ratio(F.sum(col), count(col), scale)

    def weighted_sum(self, weights: Mapping[str, str], scale: int) -> Column:
        """Return the rounded weighted sum of columns that have at most three decimal places."""
        terms = [
            F.col(name).cast("decimal(27, 3)") * lit(Decimal(weight))
            for name, weight in weights.items()
        ]
        return self.rule(reduce(add, terms), scale).cast("double")


half_away = Rounding(F.round)
half_even = Rounding(bround)


def zero_unless_positive(divisor: str, ratio: Column) -> Column:
    """Return ``ratio`` where ``divisor`` is positive, and 0 otherwise."""
    return when(F.col(divisor) > 0, ratio).otherwise(0.0)
