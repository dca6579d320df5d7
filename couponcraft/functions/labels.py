"""Row predicates, counting helpers and the redemption label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days after receipt within which a redemption counts as positive.
LABEL_HORIZON_DAYS = 15


def redeemed() -> Column:
    """A coupon received and used: coupon and purchase date both set."""
    return F.col("coupon_id").isNotNull() & F.col("date").isNotNull()


def unused() -> Column:
    """A coupon received and not used."""
    return F.col("coupon_id").isNotNull() & F.col("date").isNull()


def rows() -> Column:
    return F.count(F.lit(1))


def count_or_null(cond: Column) -> Column:
    """Rows meeting ``cond``; NULL when none do."""
    return F.nullif(F.count_if(cond), F.lit(0))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def redemption_label(date: Column, received: Column) -> Column:
    """0 when not used, 1 when used within 15 days of receipt (a date before
    receipt also gives 1), else -1."""
    return (
        F.when(date.isNull(), F.lit(0))
        .when(F.datediff(date, received) <= LABEL_HORIZON_DAYS, F.lit(1))
        .otherwise(F.lit(-1))
        .cast("int")
    )


def within_horizon(date: Column, received: Column) -> Column:
    """Used from 0 to 15 days after receipt."""
    gap = F.datediff(date, received)
    return (gap >= 0) & (gap <= LABEL_HORIZON_DAYS)
