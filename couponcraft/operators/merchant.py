"""Shop features from the offline feature window.

Shop-level totals are attached to finer grains by joining a small shop
grain, never by a window partitioned by shop: one shop may hold a large
share of all rows, and a join lets adaptive execution broadcast the grain
or split the skewed side, where a window would put the shop in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponcraft.functions.labels import count_or_null, ratio, redeemed, rows, unused
from couponcraft.operators import receipt_groups as groups
from couponcraft.operators.joins import rows_among

S, U, M, C = "split_id", "user_id", "merchant_id", "coupon_id"


def merchant_counts(f: DataFrame) -> DataFrame:
    """Receipts, unused, redeemed, rate, sales and distinct coupons and
    shoppers per split and shop.

    Counts come from shop-coupon counts and distinct shoppers from the
    distinct shop-shopper pairs: two plain aggregations spread by coupon and
    by shopper, so a dominant shop is never one group of raw rows."""
    by_coupon = f.groupBy(S, M, C).agg(
        rows().alias("_n"),
        F.count_if(unused()).alias("_u"),
        F.count_if(redeemed()).alias("_r"),
        F.count_if(F.col("date").isNotNull()).alias("_s"),
    )
    zero = F.lit(0)
    shop = by_coupon.groupBy(S, M).agg(
        F.sum("_n").alias("receipts"),
        F.nullif(F.sum("_u"), zero).alias("unused"),
        F.nullif(F.sum("_r"), zero).alias("redeemed"),
        ratio(F.sum("_r"), F.sum("_n")).alias("redeem_rate"),
        F.nullif(F.sum("_s"), zero).alias("sales"),
        F.count(C).alias("coupons"),
    )
    users = f.select(S, M, U).distinct().groupBy(S, M).agg(F.count(U).alias("users"))
    return shop.join(users, [S, M]).select(
        S, M, "receipts", "unused", "redeemed", "redeem_rate", "sales", "coupons", "users"
    )


def _stats(df: DataFrame, keys: list[str], value: str, prefix: str, suffix: str) -> DataFrame:
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.avg(v).alias(f"mean_{prefix}{suffix}"),
        F.median(v).alias(f"median_{prefix}{suffix}"),
        F.min(v).alias(f"min_{prefix}{suffix}"),
        F.max(v).alias(f"max_{prefix}{suffix}"),
    )


def merchant_discount_stats(f: DataFrame) -> DataFrame:
    """Mean, exact median, minimum and maximum rate of the shop's redeemed coupons."""
    return _stats(f.filter(redeemed()), [S, M], "rate", "rate", "").select(
        S, M, "mean_rate", "median_rate", "min_rate", "max_rate"
    )


def merchant_distance_stats(f: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and exact median distance of redeeming shoppers."""
    return _stats(f.filter(redeemed()), [S, M], "distance", "distance", "").select(
        S,
        M,
        "min_distance",
        "max_distance",
        "mean_distance",
        "median_distance",
    )


def merchant_pair_counts(f: DataFrame) -> DataFrame:
    """Receipts and redemptions of each coupon at each shop."""
    return (
        f.filter(F.col(C).isNotNull())
        .groupBy(S, M, C)
        .agg(rows().alias("receipts"), count_or_null(F.col("date").isNotNull()).alias("redeemed"))
    )


def _two_level_means(pairs: DataFrame, count: str, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    (k1, name1), (k2, name2) = first, second
    a = pairs.groupBy(S, k1).agg(F.avg(count).alias("value")).select(S, F.lit(name1).alias("kind"), F.col(k1).alias("id"), "value")
    b = pairs.groupBy(S, k2).agg(F.avg(count).alias("value")).select(S, F.lit(name2).alias("kind"), F.col(k2).alias("id"), "value")
    return a.unionByName(b)


def redeemed_user_merchant_pairs(f: DataFrame) -> DataFrame:
    return f.filter(redeemed()).groupBy(S, U, M).agg(rows().alias("n"))


def redeemed_merchant_coupon_pairs(f: DataFrame) -> DataFrame:
    return f.filter(redeemed()).groupBy(S, M, C).agg(rows().alias("n"))


def merchant_mean_redeemed(f: DataFrame) -> DataFrame:
    """Mean redemptions per redeemed shop of each shopper (kind 'user') and
    per redeeming shopper of each shop (kind 'merchant')."""
    return _two_level_means(redeemed_user_merchant_pairs(f), "n", (U, "user"), (M, "merchant"))


def coupon_mean_redeemed(f: DataFrame) -> DataFrame:
    """Mean redemptions per redeemed coupon of each shop (kind 'merchant')
    and per redeeming shop of each coupon (kind 'coupon')."""
    return _two_level_means(redeemed_merchant_coupon_pairs(f), "n", (M, "merchant"), (C, "coupon"))


def _merchant_coupon_shares(f: DataFrame) -> DataFrame:
    """Per shop: redeemed rows over all rows (legacy share) and redeemed
    coupons over distinct coupons, from shop-coupon counts (two plain
    aggregations; no row expansion for the distinct counts)."""
    pairs = f.groupBy(S, M, C).agg(rows().alias("_n"), F.count_if(redeemed()).alias("_r"))
    has_coupon = F.col(C).isNotNull()
    return pairs.groupBy(S, M).agg(
        ratio(F.sum("_r"), F.sum("_n")).alias("ratio"),
        ratio(F.count_if(has_coupon & (F.col("_r") > 0)), F.count_if(has_coupon)).alias("ratio_fixed"),
    )


def merchant_coupon_ratio(f: DataFrame) -> DataFrame:
    """For redeemed shop-coupon pairs: the shop's redemption share as the
    legacy definition computes it (row counts) and the distinct-coupon share."""
    pairs = redeemed_merchant_coupon_pairs(f).select(S, M, C)
    return pairs.join(_merchant_coupon_shares(f), [S, M]).select(S, M, C, "ratio", "ratio_fixed")


def redeemed_merchants(f: DataFrame) -> DataFrame:
    """Shops with at least one redemption, with their redemption count."""
    return f.filter(redeemed()).groupBy(S, M).agg(rows().alias("redeemed"))


def _delay_stats(f: DataFrame, key: str) -> DataFrame:
    delay = F.datediff(F.col("date"), F.col("date_received"))
    return (
        f.filter(redeemed())
        .select(S, key, delay.alias("delay"))
        .groupBy(S, key)
        .agg(
            F.avg("delay").alias("mean_days"),
            F.median("delay").alias("median_days"),
            F.min("delay").cast("int").alias("min_days"),
            F.max("delay").cast("int").alias("max_days"),
        )
    )


def merchant_redeem_delay(f: DataFrame) -> DataFrame:
    """Mean, exact median, minimum and maximum days from receipt to use per shop."""
    return _delay_stats(f, M)


def coupon_redeem_delay(f: DataFrame) -> DataFrame:
    """Mean, exact median, minimum and maximum days from receipt to use per coupon."""
    return _delay_stats(f, C)


def merchant_top_coupon_user(f: DataFrame) -> DataFrame:
    """The shop's most received coupon and most frequent shopper, smallest id
    on ties. ``min`` over ``(-count, id)`` structs is a plain partial
    aggregate, so a busy shop never lands in one task."""
    coupon_counts = f.filter(F.col(C).isNotNull()).groupBy(S, M, C).agg(rows().alias("n"))
    user_counts = f.groupBy(S, M, U).agg(rows().alias("n"))

    def top(counts: DataFrame, key: str, name: str) -> DataFrame:
        best = F.min(F.struct((-F.col("n")).alias("neg"), F.col(key).alias("id"))).alias("t")
        return counts.groupBy(S, M).agg(best).select(
            S, M, F.col("t.id").alias(name), (-F.col("t.neg")).alias(f"{name}_rows")
        )

    top_coupon = top(coupon_counts, C, "top_coupon")
    top_user = top(user_counts, U, "top_user")
    return top_user.join(top_coupon, [S, M], "left").select(
        S, M, "top_coupon", "top_coupon_rows", "top_user", "top_user_rows"
    )


def approx_merchant_discount_quantiles(f: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the rate of redeemed coupons per shop, from a
    mergeable quantile sketch (rank error about ``1/accuracy``)."""
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    return (
        f.filter(redeemed() & F.col("rate").isNotNull())
        .groupBy(S, M)
        .agg(q.alias("q"))
        .select(S, M, F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def merchant_family(f: DataFrame) -> DataFrame:
    """All shop features on each distinct (shopper, shop, coupon) of the
    feature window ``f``; see ``merchant_features``."""
    return merchant_features(groups.receipt_groups(f))


def merchant_features(g: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """All shop features on each distinct (shopper, shop, coupon), rolled up
    from ``receipt_groups``, with the legacy guard rules: pair-attached values
    are NULL unless the pair had a redemption. ``wanted`` limits the result to
    the combinations that it holds."""
    # Shopper-side values: all windows share one shuffle by shopper, over one row per shop and coupon.
    shop_of_user = Window.partitionBy(S, U, M)
    base = g.groupBy(S, U, M, C).agg(groups.redeemed().alias("_redeemed")).repartition(S, U)
    base = base.withColumns(
        {
            "m_user_redeemed": groups.null_if_none(F.sum("_redeemed").over(shop_of_user)),
            "_first": F.row_number().over(shop_of_user.orderBy(C)) == 1,
        }
    )
    per_shop = F.avg(F.when(F.col("_first"), F.col("m_user_redeemed"))).over(Window.partitionBy(S, U))
    has_um = F.col("m_user_redeemed").isNotNull()
    base = base.select(S, U, M, C, "m_user_redeemed", F.when(has_um, per_shop).alias("u_mean_redeemed_per_merchant"))
    if wanted is not None:
        base = rows_among(base, wanted, [S, U, M, C])

    shop = g.groupBy(S, M).agg(
        groups.receipts().alias("m_receipts"),
        groups.null_if_none(groups.unused()).alias("m_unused"),
        groups.null_if_none(groups.redeemed()).alias("m_redeemed"),
        ratio(groups.redeemed(), groups.receipts()).alias("m_redeem_rate"),
        groups.null_if_none(groups.sales()).alias("m_sales"),
        *[stat.alias(f"m_{value}_{name}") for value in ("rate", "distance") for name, stat in groups.redeemed_values(value).items()],
    )
    users = g.groupBy(S, U, M).agg(groups.null_if_none(groups.redeemed()).alias("n"))
    m_mean = users.groupBy(S, M).agg(F.avg("n").alias("m_mean_redeemed_per_user"))
    coupons = g.groupBy(S, M, C).agg(groups.receipts().alias("rows"), groups.null_if_none(groups.redeemed()).alias("mc_redeemed"))
    has_coupon = F.col(C).isNotNull()
    m_coupons = coupons.groupBy(S, M).agg(
        ratio(F.coalesce(F.sum("mc_redeemed"), F.lit(0)), F.sum("rows")).alias("m_coupon_ratio"),
        ratio(F.count("mc_redeemed"), F.count_if(has_coupon)).alias("m_coupon_ratio_fixed"),
        F.avg("mc_redeemed").alias("m_mean_redeemed_per_coupon"),
    )
    c_mean = coupons.groupBy(S, C).agg(F.avg("mc_redeemed").alias("c_mean_redeemed_per_merchant"))

    # The shop-level tables are partitioned alike; they meet before the wide table is shuffled by shop.
    out = base.join(shop.join(m_mean, [S, M]).join(m_coupons, [S, M]), [S, M], "left")
    out = out.join(coupons.select(S, M, C, "mc_redeemed"), [S, M, C], "left").join(c_mean, [S, C], "left")
    of_pair = {"m_mean_redeemed_per_user": has_um} | dict.fromkeys(
        ("m_coupon_ratio", "m_coupon_ratio_fixed", "m_mean_redeemed_per_coupon", "c_mean_redeemed_per_merchant"), F.col("mc_redeemed").isNotNull()
    )
    out = out.withColumns({name: F.when(qualifies, F.col(name)) for name, qualifies in of_pair.items()})
    return out.select(
        S,
        U,
        M,
        C,
        "m_receipts",
        "m_unused",
        "m_redeemed",
        "m_redeem_rate",
        "m_rate_mean",
        "m_rate_median",
        "m_rate_max",
        "m_rate_min",
        "m_sales",
        "m_user_redeemed",
        "u_mean_redeemed_per_merchant",
        "m_mean_redeemed_per_user",
        "mc_redeemed",
        "m_coupon_ratio",
        "m_coupon_ratio_fixed",
        "m_mean_redeemed_per_coupon",
        "c_mean_redeemed_per_merchant",
        "m_distance_min",
        "m_distance_max",
        "m_distance_mean",
        "m_distance_median",
    )
