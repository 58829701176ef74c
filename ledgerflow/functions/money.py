"""Money as exact decimals.

Amounts arrive as doubles and are published as decimal(38, 9).  Spark
shrinks the scale when two decimal(38, 9) values are added or multiplied, so
arithmetic runs on narrower operands whose results keep all nine decimals,
and only the result is widened back to the published type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)


def money(value: Column) -> Column:
    """A number as a published money value, decimal(38, 9)."""
    return value.cast(MONEY)


def operand(value: Column, digits: int = 28) -> Column:
    """A money value narrowed for arithmetic so that the result keeps scale 9."""
    return value.cast(T.DecimalType(digits, 9))


def money_sum(value: Column, zero_when_empty: bool = True) -> Column:
    """Sum of money values, nulls adding nothing; 0 (or null) when nothing is summed."""
    total = F.sum(money(value))
    return money(F.coalesce(total, F.lit(0))) if zero_when_empty else money(total)
