"""Coupon terms with the days on which they held.

A shop may change what a coupon is worth while it is handed out. Each receipt
should then be described by the terms of its own day, not by those of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponcraft.functions.terms import is_threshold_of, normalise_terms, off_of, rate_of, threshold_of

C, D = "coupon_id", "date_received"


def terms_history(offline: DataFrame, test: DataFrame) -> DataFrame:
    """One row per coupon and stretch of days with the same terms.

    ``valid_from`` is the first day on which the terms were seen, ``valid_to``
    the day before other terms were; NULL while they still hold. If one day has several
    terms, the most frequent count, then the smallest text. Rows without terms say nothing.
    """
    logs = offline.select(C, D, "discount_rate").unionByName(test.select(C, D, "discount_rate"))
    seen = logs.select(C, D, normalise_terms(F.col("discount_rate")).alias("terms")).dropna()
    counted = seen.groupBy(C, D, "terms").agg((-F.count(F.lit(1))).alias("order"))
    days = counted.groupBy(C, D).agg(F.min(F.struct("order", "terms"))["terms"].alias("terms"))
    # At most one row per coupon and day.
    by_day = Window.partitionBy(C).orderBy(D)
    changes = days.withColumn("before", F.lag("terms").over(by_day)).where(~F.col("terms").eqNullSafe(F.col("before")))
    text = F.col("terms")
    return changes.select(
        C,
        F.col(D).alias("valid_from"),
        F.date_sub(F.lead(D).over(by_day), 1).alias("valid_to"),
        "terms",
        rate_of(text).alias("rate"),
        threshold_of(text).alias("threshold"),
        off_of(text).alias("off"),
        is_threshold_of(text).alias("is_threshold"),
    )


def with_terms_of_day(receipts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the terms that held on the day of each receipt.

    Terms that changed before a day without any still hold on it. A receipt from
    before the first known terms gets those. Receipts without a coupon or a day, and coupons
    without known terms, get NULL. ``receipts`` must not have the added columns.
    """
    first = F.row_number().over(Window.partitionBy(C).orderBy("valid_from")) == 1
    spans = history.withColumn("valid_from", F.when(~first, F.col("valid_from"))).withColumnRenamed(C, "_coupon")
    day = F.col(D)
    holds = (F.col("valid_from").isNull() | (day >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    joined = receipts.join(spans, (F.col(C) == F.col("_coupon")) & day.isNotNull() & holds, "left")
    return joined.drop("_coupon", "valid_from", "valid_to")
