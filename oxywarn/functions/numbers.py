"""Numeric helpers. Missing values are always null, never NaN, which Spark sorts highest."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation. Spark's own cast would also accept "72d", "NaN" and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or null."""
    return F.when(denominator != 0, numerator / denominator).otherwise(0.0)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond a double's 53-bit precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def stable_mean(column: str) -> Column:
    """Compute the mean using a decimal sum, so the result is independent of row order."""
    total = F.sum(F.col(column).cast("decimal(38, 18)")).cast("double")
    return F.try_divide(total, F.count(column))
