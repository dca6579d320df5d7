"""Shopper features from the offline feature window.

Every function takes the feature rows ``f`` (see ``windows.feature_rows``:
offline rows tagged with ``split_id`` plus parsed terms) and keeps
``split_id`` in every grain, so all splits are computed in one pass.
Repeated rows count each time, as in the logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponcraft.functions.labels import count_or_null, ratio, redeemed, rows, unused
from couponcraft.operators import receipt_groups as groups
from couponcraft.operators.joins import null_safe_left_join, rows_among

S, U, M, C = "split_id", "user_id", "merchant_id", "coupon_id"


def user_counts(f: DataFrame) -> DataFrame:
    """Receipts, unused and redeemed counts, redemption rate and distinct
    coupons per split and shopper."""
    return f.groupBy(S, U).agg(
        rows().alias("receipts"),
        count_or_null(unused()).alias("unused"),
        count_or_null(redeemed()).alias("redeemed"),
        ratio(F.count_if(redeemed()), rows()).alias("redeem_rate"),
        F.count_distinct(C).alias("coupons"),
    )


def user_coupon_counts(f: DataFrame) -> DataFrame:
    """Receipts, unused and redeemed counts and rate per shopper and coupon."""
    return (
        f.filter(F.col(C).isNotNull())
        .groupBy(S, U, C)
        .agg(
            rows().alias("receipts"),
            count_or_null(unused()).alias("unused"),
            count_or_null(redeemed()).alias("redeemed"),
            ratio(F.count_if(redeemed()), rows()).alias("redeem_rate"),
        )
    )


def _by_kind(f: DataFrame, keys: list[str]) -> DataFrame:
    # One shuffle for both groupings: each row is emitted once per kind.
    kinds = F.explode(
        F.array(
            F.struct(F.lit("threshold").alias("kind"), F.col("threshold").alias("value")),
            F.struct(F.lit("off").alias("kind"), F.col("off").alias("value")),
        )
    )
    return (
        f.select(*keys, redeemed().alias("is_r"), kinds.alias("k"))
        .select(*keys, "is_r", "k.kind", "k.value")
        .groupBy(*keys, "kind", "value")
        .agg(rows().alias("rows"), ratio(F.count_if("is_r"), rows()).alias("redeem_rate"))
    )


def threshold_redeem_rate(f: DataFrame) -> DataFrame:
    """Redemption rate of all coupons sharing a spend threshold, and of all
    sharing an amount off; NULL (direct rate) is a group of its own."""
    return _by_kind(f, [S])


def user_threshold_redeem_rate(f: DataFrame) -> DataFrame:
    """As ``threshold_redeem_rate`` within each shopper's rows."""
    return _by_kind(f, [S, U])


def _value_stats(df: DataFrame, keys: list[str], value: str, names: dict[str, str]) -> DataFrame:
    v = F.col(value)
    aggs = {
        "mean": F.avg(v),
        "median": F.median(v),
        "min": F.min(v),
        "max": F.max(v),
    }
    return df.groupBy(*keys).agg(*[aggs[k].alias(n) for k, n in names.items()])


def user_discount_stats(f: DataFrame) -> DataFrame:
    """Mean, exact median, minimum and maximum rate of redeemed coupons."""
    names = {"mean": "mean_rate", "median": "median_rate", "min": "min_rate", "max": "max_rate"}
    return _value_stats(f.filter(redeemed()), [S, U], "rate", names)


def user_distance_stats(f: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and exact median distance over redeemed rows."""
    names = {"min": "min_distance", "max": "max_distance", "mean": "mean_distance", "median": "median_distance"}
    return _value_stats(f.filter(redeemed()), [S, U], "distance", names)


def user_merchant_redeemed(f: DataFrame) -> DataFrame:
    """Per redeemed shopper-shop pair: its redemptions, the shopper's total,
    and the two constant flags kept as features."""
    pairs = f.filter(redeemed()).groupBy(S, U, M).agg(rows().alias("pair_redeemed"))
    # A shopper's window holds at most one row per shop it redeemed at.
    per_user = Window.partitionBy(S, U)
    return pairs.select(
        S,
        U,
        M,
        "pair_redeemed",
        F.sum("pair_redeemed").over(per_user).alias("user_redeemed"),
        F.lit(1.0).alias("pair_flag"),
        F.lit(1.0).alias("user_flag"),
    )


def _redeemed_set(f: DataFrame, member: str, list_name: str, count_name: str) -> DataFrame:
    members = f.filter(redeemed()).select(S, U, member).distinct()
    return members.groupBy(S, U).agg(
        F.array_sort(F.collect_list(member)).alias(list_name),
        rows().cast("int").alias(count_name),
    )


def user_redeemed_merchants(f: DataFrame) -> DataFrame:
    """Ascending set of shops where the shopper redeemed, for one-hot features."""
    return _redeemed_set(f, M, "merchants", "merchant_count")


def user_redeemed_coupons(f: DataFrame) -> DataFrame:
    """Ascending set of coupons the shopper redeemed, for one-hot features."""
    return _redeemed_set(f, C, "coupons", "coupon_count")


def user_offline_family(f: DataFrame) -> DataFrame:
    """All offline shopper features on each distinct (shopper, coupon, shop)
    of the feature window ``f``; see ``user_offline_features``."""
    return user_offline_features(groups.receipt_groups(f))


def _rate_of_terms(kind: str) -> Column:
    """The redemption rate over the shopper's counted terms that share the row's threshold or amount off."""
    none = F.struct(F.lit(0).cast("long").alias("redeemed"), F.lit(0).cast("long").alias("rows"))

    def add(total: Column, terms: Column) -> Column:
        same = terms[kind].eqNullSafe(F.col(kind))
        return F.struct(
            (total["redeemed"] + F.when(same, terms["redeemed"]).otherwise(0)).alias("redeemed"),
            (total["rows"] + F.when(same, terms["rows"]).otherwise(0)).alias("rows"),
        )

    return F.aggregate("_terms", none, add, lambda total: ratio(total["redeemed"], total["rows"]))


def user_offline_features(g: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """All offline shopper features on each distinct (shopper, coupon, shop),
    rolled up from ``receipt_groups``.

    Guard rules follow the legacy feature set: a shopper-level count that
    was attached through a table of qualifying pairs is NULL unless
    the pair qualifies (e.g. ``u_unused`` needs ``uc_unused``).

    ``wanted`` limits the result to the combinations that it holds.
    """
    # Both values come from one text, also where a coupon has several.
    terms = F.min(F.when(F.col("threshold").isNotNull(), F.struct("threshold", "off")))
    base = g.groupBy(S, U, C, M).agg(
        terms.alias("terms"), groups.receipts().alias("_n"), groups.unused().alias("_unused"), groups.redeemed().alias("_redeemed")
    ).repartition(S, U)
    # Totals of the shopper's pairs: all windows share one shuffle by shopper, over one row per coupon and shop.
    coupon, shop = Window.partitionBy(S, U, C), Window.partitionBy(S, U, M)
    base = base.select(
        S,
        U,
        C,
        M,
        "terms.threshold",
        "terms.off",
        F.sum("_n").over(coupon).alias("uc_receipts"),
        groups.null_if_none(F.sum("_unused").over(coupon)).alias("uc_unused"),
        groups.null_if_none(F.sum("_redeemed").over(coupon)).alias("uc_redeemed"),
        groups.null_if_none(F.sum("_redeemed").over(shop)).alias("u_merchant_redeemed"),
    )

    if wanted is not None:
        base = rows_among(base, wanted, [S, U, C, M])
    user = g.groupBy(S, U).agg(
        groups.receipts().alias("_u_receipts"),
        groups.unused().alias("_u_unused"),
        groups.redeemed().alias("_u_redeemed"),
        *[stat.alias(f"u_{value}_{name}") for value in ("rate", "distance") for name, stat in groups.redeemed_values(value).items()],
    )
    by_terms = g.groupBy(S, U, "threshold", "off").agg(groups.redeemed().alias("redeemed"), groups.receipts().alias("rows"))
    # At most one entry per distinct terms.
    user_terms = by_terms.groupBy(S, U).agg(F.collect_list(F.struct("threshold", "off", "redeemed", "rows")).alias("_terms"))
    by_threshold = g.groupBy(S, "threshold").agg(ratio(groups.redeemed(), groups.receipts()).alias("threshold_redeem_rate"))
    by_off = g.groupBy(S, "off").agg(ratio(groups.redeemed(), groups.receipts()).alias("off_redeem_rate"))

    out = base.join(user, [S, U], "left").join(user_terms, [S, U], "left")
    out = out.withColumns({"u_threshold_redeem_rate": _rate_of_terms("threshold"), "u_off_redeem_rate": _rate_of_terms("off")}).drop("_terms")
    out = null_safe_left_join(out, by_threshold, [S, "threshold"])
    out = null_safe_left_join(out, by_off, [S, "off"])

    has_um = F.col("u_merchant_redeemed").isNotNull()
    return out.select(
        S,
        U,
        C,
        M,
        F.col("_u_receipts").alias("u_receipts"),
        "uc_receipts",
        F.when(F.col("uc_unused").isNotNull(), F.col("_u_unused")).alias("u_unused"),
        "uc_unused",
        F.when(F.col("uc_redeemed").isNotNull(), F.col("_u_redeemed")).alias("u_redeemed"),
        "uc_redeemed",
        ratio(F.col("_u_redeemed"), F.col("_u_receipts")).alias("u_redeem_rate"),
        ratio(F.coalesce("uc_redeemed", F.lit(0)), F.col("uc_receipts")).alias("uc_redeem_rate"),
        "threshold",
        "off",
        "threshold_redeem_rate",
        "off_redeem_rate",
        "u_threshold_redeem_rate",
        "u_off_redeem_rate",
        "u_rate_mean",
        "u_rate_median",
        "u_rate_min",
        "u_rate_max",
        "u_merchant_redeemed",
        F.when(has_um, F.lit(1.0)).alias("u_merchant_redeemed_flag"),
        F.when(has_um, F.col("_u_redeemed")).alias("u_redeemed_any_merchant"),
        F.when(has_um, F.lit(1.0)).alias("u_redeemed_flag"),
        "u_distance_min",
        "u_distance_max",
        "u_distance_mean",
        "u_distance_median",
    )
