"""Small numeric and logical helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def squared(value: Column) -> Column:
    """Square a value without casting it to double, as ``pow`` would."""
    return value * value


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow and precision loss when multiplying."""
    return count.cast("decimal(19,0)")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
