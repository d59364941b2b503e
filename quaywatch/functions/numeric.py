"""Rounded ratios and means that are independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, rint, when


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Divide an integer by a count, rounding half away from zero to one decimal place.

    Uses integer arithmetic so that ties are exact. Returns null if `count` is 0.
    """
    divisor = when(count > 0, count * 2)
    tenths = call_function("div", F.abs(numerator) * 20 + count, divisor)
    return when(numerator < 0, -tenths).otherwise(tenths) / 10


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` to one decimal place, or null if `total` is 0."""
    return rounded_ratio(part * 100, total)


def mean_money(amount: Column) -> Column:
    """Aggregate `amount` to its mean, rounded half away from zero to the cent.

    Amounts are summed as whole cents to avoid floating-point error. Sub-cent amounts, NaN and
    infinity are averaged without prior rounding.
    """
    scaled = amount * 100
    cents = when(rint(scaled) / 100 == amount, rint(scaled)).otherwise(scaled)
    return F.round(avg(cents)) / 100


def is_finite(value: Column) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")
