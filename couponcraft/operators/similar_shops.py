"""Shops whose buyers overlap: partners for a coupon, and stand-ins for shops with little history.

Most buyers know few shops, and many know the same ones. Equal baskets are
counted once, and every basket adds its count to its pairs of shops.

A buyer with very many shops would make a pair of nearly any two of them. Such
wide buyers are listed at their shops instead. If two shops share none but wide
buyers, their similarity depends on the two lists and the number of buyers
alone; so of all shops with one list, only the smallest can rank high, and only
these are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponcraft.runtime import bounded_broadcast, cut_lineage

U, M = "user_id", "merchant_id"

# A buyer with more shops than this is wide.
WIDE_SHOPS = 200


def _pairs_of_baskets(bought: DataFrame) -> DataFrame:
    """Shops ``a`` < ``b`` with their number of common buyers, ``shared``."""
    baskets = bought.groupBy(U).agg(F.sort_array(F.collect_list(M)).alias("shops")).where(F.size("shops") > 1)
    counted = baskets.groupBy("shops").agg(F.count(F.lit(1)).alias("n"))
    first = counted.select("n", "shops", F.posexplode("shops").alias("at", "a"))
    later = F.slice("shops", F.col("at") + 2, F.size("shops"))
    return first.select("n", "a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.sum("n").alias("shared"))


def _pairs_of_wide_buyers(shops: DataFrame, top: int) -> DataFrame:
    """Each shop ``a`` with the smallest shops ``b`` of every list of wide buyers that meets its own."""
    listed = shops.where(F.size("wide") > 0)
    by_size = Window.partitionBy("wide").orderBy("buyers", M)
    # One more than asked for, since a shop may be among the smallest itself.
    smallest = listed.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= top + 1)
    lists = listed.select("wide").distinct()
    here = lists.select("wide", F.explode("wide").alias("buyer"))
    there = lists.select(F.col("wide").alias("other"), F.explode("wide").alias("buyer"))
    meeting = here.join(there, "buyer").select("wide", "other").distinct()
    found = meeting.join(smallest.select(F.col("wide").alias("other"), F.col(M).alias("b")), "other")
    return listed.select("wide", F.col(M).alias("a")).join(found, "wide").where("a <> b").select("a", "b")


def similar_merchants(offline: DataFrame, top: int = 10, wide_shops: int = WIDE_SHOPS) -> DataFrame:
    """For every shop, the ``top`` other shops with the largest share of common buyers.

    The share is taken of all buyers of either shop; equal shares go to the
    smaller id. Purchases without a shopper or shop don't count, and shops
    without a common buyer are never listed. ``wide_shops`` changes how buyers
    are compared, not the result.
    """
    known = F.col("date").isNotNull() & F.col(U).isNotNull() & F.col(M).isNotNull()
    bought = cut_lineage(offline.where(known).select(U, M).distinct())
    wide = bounded_broadcast(bought.groupBy(U).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > wide_shops).select(U))
    listed = bought.join(wide, U, "left_semi").groupBy(M).agg(F.sort_array(F.collect_list(U)).alias("wide"))
    sizes = bought.groupBy(M).agg(F.count(F.lit(1)).alias("buyers"))
    shops = cut_lineage(
        sizes.join(listed, M, "left").withColumn("wide", F.coalesce("wide", F.array().cast("array<bigint>")))
    )

    pairs = _pairs_of_baskets(bought.join(wide, U, "left_anti"))
    turned = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = pairs.select("shared", turned).unionByName(_pairs_of_wide_buyers(shops, top).withColumn("shared", F.lit(0).cast("long")))
    pairs = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    for side in ("a", "b"):
        pairs = pairs.join(shops.select(F.col(M).alias(side), F.struct("buyers", "wide").alias(f"shop_{side}")), side)

    shared = F.col("shared") + F.size(F.array_intersect("shop_a.wide", "shop_b.wide"))
    either = F.col("shop_a.buyers") + F.col("shop_b.buyers") - F.col("shared")
    compared = pairs.withColumn("shared", shared).select("a", "b", "shared", (F.col("shared") / either).alias("similarity"))
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return compared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        F.col("a").alias(M), "rank", F.col("b").alias("similar_merchant"), "shared", "similarity"
    )
