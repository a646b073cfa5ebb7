"""Numeric helpers for precision-sensitive calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to two decimals (half away from zero), or null if ``count`` is zero.

    Uses decimal division because floating-point error can round halfway values in the wrong direction.
    """
    return F.round(F.try_divide(total.cast("decimal(20,0)"), count), 2).cast("double")


def percent_of(part: Column, total: Column | int) -> Column:
    return F.try_divide(part * 100.0, F.lit(total))
