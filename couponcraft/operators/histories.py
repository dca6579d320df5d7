"""Histories that move with the day: what was known about a shop or shopper on each day.

Rows are counted per day first. A shop or shopper then has at most one row per
day, so windows over its days stay small however many rows it has in the logs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days of history before a coupon is handed out, and of online activity before a purchase.
HISTORY_DAYS = 104
ONLINE_DAYS = 15

U, M, C = "user_id", "merchant_id", "coupon_id"


def _united(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Cut the spans of each key so that no day is covered twice; one row per day a span starts on at most."""
    longest = spans.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    free = F.greatest("start", F.date_add(F.max("end").over(earlier), 1))
    return longest.withColumn("start", free).where("start <= end")


def merchant_rolling_history(offline: DataFrame, test: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """For each shop and day on which it hands out coupons, its receipts of the ``days`` days before.

    Every receipt counts from the day after it on, and for as long as it lies
    in the window; a redemption also waits for the day after its purchase.
    Only the starts and ends of these spans are summed, so a receipt isn't
    repeated for each day that sees it. For distinct shoppers and coupons, the spans of one
    shopper or coupon at a shop are united first.
    """
    received = F.col(C).isNotNull() & F.col("date_received").isNotNull()
    asked = offline.where(received).select(M, F.col("date_received").alias("day"))
    asked = asked.unionByName(test.where(received).select(M, F.col("date_received").alias("day"))).distinct()

    end = F.date_add("date_received", days)
    receipts = offline.where(received).select(M, U, C, F.date_add("date_received", 1).alias("start"), end.alias("end"))
    used = offline.where(received & F.col("date").isNotNull()).select(
        M, U, F.date_add(F.greatest("date_received", "date"), 1).alias("start"), end.alias("end")
    )
    used = used.where("start <= end")
    measures = {
        "receipts": receipts,
        "redeemed": used,
        "users": _united(receipts, [M, U]),
        "coupons": _united(receipts, [M, C]),
        "redeeming_users": _united(used, [M, U]),
    }
    counted = [
        spans.groupBy(M, "start", "end").agg(F.count(F.lit(1)).alias("n")).withColumn("measure", F.lit(name)) for name, spans in measures.items()
    ]
    turns = F.inline(
        F.array(
            F.struct(F.col("start").alias("day"), F.col("n").alias("change")),
            F.struct(F.date_add("end", 1).alias("day"), (-F.col("n")).alias("change")),
        )
    )
    changes = reduce(DataFrame.unionByName, counted).select(M, "measure", turns)
    per_day = changes.groupBy(M, "day").agg(*[F.sum(F.when(F.col("measure") == name, F.col("change"))).alias(name) for name in measures])
    # At most one row per shop and day.
    so_far = Window.partitionBy(M).orderBy("day")
    rows = per_day.join(asked.withColumn("asked", F.lit(True)), [M, "day"], "full")
    sums = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name) for name in measures]
    return rows.select(M, "day", "asked", *sums).where("asked").drop("asked")


def redemption_curve(offline: DataFrame) -> DataFrame:
    """Per shop, the share of coupons used within so many days of receipt.

    A coupon that is still unused when the log ends counts as at risk for the
    days that it could be watched, not as one that is never used.
    """
    last = offline.agg(F.max("date").alias("last"))
    received = offline.where(F.col(C).isNotNull() & F.col("date_received").isNotNull()).join(F.broadcast(last))
    days = F.datediff(F.coalesce("date", "last"), "date_received").alias("days")
    per_day = received.groupBy(M, days).agg(F.count("date").alias("used"), F.count(F.lit(1)).alias("rows")).where("days >= 0")
    # One row per shop and number of days.
    or_longer = Window.partitionBy(M).orderBy(F.desc("days"))
    or_fewer = Window.partitionBy(M).orderBy("days")
    curve = per_day.withColumn("at_risk", F.sum("rows").over(or_longer))
    left = F.product(1 - F.col("used") / F.col("at_risk")).over(or_fewer)
    return curve.select(M, "days", "used", "at_risk", (1 - left).alias("used_share")).where("used > 0")


def _seen_before(rows: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """Add what the shopper did online before each row's ``day``: the last day, and the counts of recent days."""
    number = F.unix_date("day")
    before = Window.partitionBy(*keys).orderBy(number)
    recent = before.rangeBetween(-ONLINE_DAYS, -1)

    def count(name: str) -> Column:
        return F.coalesce(F.sum(name).over(recent), F.lit(0)).cast("long").alias(f"{name}_{suffix}")

    last = F.max(F.when(F.col("clicks").isNotNull(), F.col("day"))).over(before.rangeBetween(Window.unboundedPreceding, -1))
    return rows.select("*", last.alias(f"last_day_{suffix}"), count("clicks"), count("receives"))


def online_to_store(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Each shopper's purchases at a shop on a day, with what they did online before, at that shop and anywhere."""
    stores = offline.where(F.col("date").isNotNull()).groupBy(U, M, F.col("date").alias("day"))
    stores = stores.agg(F.count(F.lit(1)).alias("purchases"), F.count(C).alias("with_coupon"))
    day = F.coalesce("date", "date_received").alias("day")
    actions = online.select(U, M, day, "action").where("day is not null").groupBy(U, M, "day")
    actions = actions.agg(F.count_if(F.col("action") == 0).alias("clicks"), F.count_if(F.col("action") == 2).alias("receives"))

    here = _seen_before(stores.join(actions, [U, M, "day"], "full"), [U, M], "here").where("purchases is not null")
    per_day = actions.groupBy(U, "day").agg(F.sum("clicks").alias("clicks"), F.sum("receives").alias("receives"))
    bought = stores.select(U, "day").distinct().withColumn("bought", F.lit(True))
    anywhere = _seen_before(bought.join(per_day, [U, "day"], "full"), [U], "anywhere").where("bought")
    return here.drop("clicks", "receives").join(anywhere.drop("clicks", "receives", "bought"), [U, "day"]).select(
        U, M, F.col("day").alias("date"), "purchases", "with_coupon", "last_day_here", "last_day_anywhere",
        "clicks_here", "receives_here", "clicks_anywhere", "receives_anywhere",
    )
