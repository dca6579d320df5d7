"""Calendar columns of a day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def yyyymmdd(d: Column) -> Column:
    """The day as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """Weekday, day of month, weekend flag and seven weekday indicators.

    The indicators are built by value, so all seven exist even when a weekday
    never occurs in the data.
    """
    dow = day_of_week(d)
    cols = [
        dow.alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        (dow >= 6).cast("int").alias("is_weekend"),
    ]
    cols += [(dow == k).cast("int").alias(f"weekday{k}") for k in range(1, 8)]
    return cols
