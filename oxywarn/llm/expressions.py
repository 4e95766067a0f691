"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression used in a higher-order function for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_array(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
