"""Numeric expressions. Amounts use decimal types so that sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(28, 4)
TOTAL_TYPE = DecimalType(38, 4)


def int_div(dividend: Column, divisor: int) -> Column:
    """Divide a 32-bit integer, truncating toward zero."""
    return call_function("div", dividend, lit(divisor)).cast("int")


def zero_if_null(amount: Column) -> Column:
    """Cast ``amount`` to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount.cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def sum_or_zero(amount: Column) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN, preserving nulls."""
    return (value > float("-inf")) & (value < float("inf"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
