"""Arithmetic helpers that guard against division by zero, overflow and precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName, as_column


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero or null."""
    return F.try_divide(as_column(part) * 100.0, total)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    return percent(as_column(current) - as_column(previous), previous)


def round_half_even(value: ColumnOrName) -> Column:
    return F.bround(value).cast("int")


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide and round down. The result is exact for all 64-bit integers."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def widen_integer(value: ColumnOrName) -> Column:
    """Cast an integer to decimal(38,0) to avoid overflow in sums and products."""
    return as_column(value).cast("decimal(38,0)")
