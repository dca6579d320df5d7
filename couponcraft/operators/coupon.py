"""Coupon dimension, coupon counts and calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcraft.functions.calendar import calendar_columns, day_of_week
from couponcraft.functions.labels import count_or_null, ratio, redeemed, rows
from couponcraft.functions.terms import (
    is_threshold_of,
    normalise_terms,
    off_of,
    rate_of,
    threshold_of,
)
from couponcraft.operators.joins import null_safe_left_join

S, U, M, C, D = "split_id", "user_id", "merchant_id", "coupon_id", "date_received"


def _parsed(t: F.Column) -> list:
    return [
        rate_of(t).alias("rate"),
        threshold_of(t).alias("threshold"),
        off_of(t).alias("off"),
        is_threshold_of(t).alias("is_threshold"),
    ]


def parse_discount(offline: DataFrame, test: DataFrame) -> DataFrame:
    """One row per distinct trimmed terms text of both offline and test logs,
    with its rate, spend threshold, amount off and threshold flag."""
    texts = (
        offline.select(normalise_terms(F.col("discount_rate")).alias("discount_rate"))
        .unionByName(test.select(normalise_terms(F.col("discount_rate")).alias("discount_rate")))
        .filter(F.col("discount_rate").isNotNull())
        .distinct()
    )
    return texts.select("discount_rate", *_parsed(F.col("discount_rate")))


def coupon_terms(offline: DataFrame, test: DataFrame) -> DataFrame:
    """The coupon dimension: shop, terms and parsed fields per coupon.

    ``merchants`` or ``texts`` above 1 flag a coupon that breaks the
    one-shop, one-terms rule the features rely on."""
    cols = [C, M, normalise_terms(F.col("discount_rate")).alias("terms")]
    rows_ = offline.select(*cols).unionByName(test.select(*cols)).filter(F.col(C).isNotNull())
    # Distinct shops and distinct texts per coupon, each from its own
    # distinct pairs; the two small per-coupon tables meet on the coupon.
    shops = rows_.select(C, M).distinct().groupBy(C).agg(F.min(M).alias(M), F.count(M).alias("merchants"))
    texts = rows_.select(C, "terms").distinct().groupBy(C).agg(
        F.min("terms").alias("discount_rate"), F.count("terms").alias("texts")
    )
    dim = shops.join(texts, C)
    return dim.select(C, M, "merchants", "discount_rate", "texts", *_parsed(F.col("discount_rate")))


def calendar_features(offline: DataFrame, test: DataFrame) -> DataFrame:
    """Calendar columns for every distinct receipt day of both logs."""
    days = (
        offline.select(D).unionByName(test.select(D)).filter(F.col(D).isNotNull()).distinct()
    )
    return days.select(D, *calendar_columns(F.col(D)))


def coupon_counts(f: DataFrame) -> DataFrame:
    """Receipts, redemptions and redemption rate per split and coupon."""
    return (
        f.filter(F.col(C).isNotNull())
        .groupBy(S, C)
        .agg(
            rows().alias("receipts"),
            count_or_null(F.col("date").isNotNull()).alias("redeemed"),
            ratio(F.count_if(F.col("date").isNotNull()), rows()).alias("redeem_rate"),
        )
    )


def coupon_family(f: DataFrame) -> DataFrame:
    """Coupon terms, coupon counts, receipt calendar and shopper-coupon rates
    on each distinct (shopper, coupon, receipt day) of the window."""
    base = f.select(S, U, C, D).distinct()
    # Coupon grain, NULL coupon included as its own group (joined null-safe).
    coupon = f.groupBy(S, C).agg(
        F.min("terms").alias("_terms"),
        rows().alias("c_receipts"),
        count_or_null(redeemed()).alias("c_redeemed"),
        ratio(F.count_if(redeemed()), rows()).alias("c_redeem_rate"),
    )
    coupon = coupon.select(
        S,
        C,
        is_threshold_of(F.col("_terms")).alias("c_is_threshold"),
        rate_of(F.col("_terms")).alias("c_rate"),
        threshold_of(F.col("_terms")).alias("c_threshold"),
        "c_receipts",
        "c_redeemed",
        "c_redeem_rate",
    )
    coupon_days = (
        f.filter(F.col(C).isNotNull())
        .select(S, D)
        .distinct()
        .select(S, D, day_of_week(F.col(D)).alias("d_day_of_week"), F.dayofmonth(D).cast("int").alias("d_day_of_month"))
    )
    pair = (
        f.filter(F.col(C).isNotNull())
        .groupBy(S, U, C)
        .agg(
            rows().alias("uc_coupon_receipts"),
            count_or_null(redeemed()).alias("uc_coupon_redeemed"),
            ratio(F.count_if(redeemed()), rows()).alias("uc_coupon_redeem_rate"),
        )
    )
    out = null_safe_left_join(base, coupon, [S, C])
    out = out.join(coupon_days, [S, D], "left").join(pair, [S, U, C], "left")
    return out.select(
        S,
        U,
        C,
        D,
        "c_is_threshold",
        "c_rate",
        "c_threshold",
        "c_receipts",
        "c_redeemed",
        "c_redeem_rate",
        "d_day_of_week",
        "d_day_of_month",
        "uc_coupon_receipts",
        "uc_coupon_redeemed",
        "uc_coupon_redeem_rate",
    )


def coupon_history(f: DataFrame, terms: DataFrame) -> list[tuple[DataFrame, list[str]]]:
    """Terms of every coupon in ``terms`` (see ``coupon_terms``) and redemptions
    of the window per coupon and per shopper and coupon, as tables with their keys."""
    known = f.filter(F.col(C).isNotNull())

    def redemptions(keys: list[str], prefix: str) -> DataFrame:
        return known.groupBy(*keys).agg(
            rows().alias(f"{prefix}_receipts"),
            count_or_null(redeemed()).alias(f"{prefix}_redeemed"),
            ratio(F.count_if(redeemed()), rows()).alias(f"{prefix}_redeem_rate"),
        )

    parsed = terms.select(
        C, F.col("is_threshold").alias("c_is_threshold"), F.col("rate").alias("c_rate"), F.col("threshold").alias("c_threshold")
    )
    return [(parsed, [C]), (redemptions([S, C], "c"), [S, C]), (redemptions([S, U, C], "uc_coupon"), [S, U, C])]
