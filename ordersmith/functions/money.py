"""Money as exact decimals.

Subtotals arrive as 32-bit floats with binary rounding (19.99 is stored as 19.9899998...).
Each value is rounded once to cents, half away from zero, on its stored value, and sums are
taken over those decimals, so a total never depends on the order in which partitions add up.
Results are widened to double only at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(col: str | Column) -> Column:
    """The value rounded to cents (half away from zero) as an exact decimal; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def cents_sum(col: str | Column) -> Column:
    """Exact sum of the values rounded to cents; null when every value is null."""
    return F.sum(cents(col))


def money_literal(value: float | int | str | Decimal) -> Column:
    """A threshold or amount given by the caller, as an exact decimal literal."""
    return F.lit(Decimal(str(value)))


def as_double(col: Column) -> Column:
    return col.cast("double")


def two_decimals_text(col: str | Column) -> Column:
    """Plain decimal text with exactly two decimals and no exponent (1299.5 gives 1299.50)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(38,2)").cast("string")
