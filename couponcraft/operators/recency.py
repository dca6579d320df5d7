"""Receipt recency: counts around each receipt, first/last receipt, gaps.

Features of a shopper use window functions, but only over rows already counted
by shop, coupon and day, or by day alone. Their number doesn't grow with
repeated receipts, and all windows of a table share one shuffle. Counts per shop are attached
by joining grouped grains, which adaptive execution can broadcast or split when
one shop dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponcraft.functions.calendar import yyyymmdd
from couponcraft.functions.labels import rows
from couponcraft.operators.joins import null_safe_left_join

S, U, M, C, D = "split_id", "user_id", "merchant_id", "coupon_id", "date_received"

# A task sorts its rows once per window, and each sort holds them.
ROWS_PER_TASK = 250_000


def _receipt_base(f: DataFrame) -> DataFrame:
    return f.groupBy(S, U, M, C, D).agg(rows().alias("n"))


def _grain_sum(base: DataFrame, keys: list[str], name: str) -> DataFrame:
    return base.groupBy(*keys).agg(F.sum("n").alias(name))


class _Grains:
    """Receipt counts at every grain, each aggregated once from the
    (shopper, shop, coupon, day) counts and reused by the coarser grains:
    shopper totals and distinct shops come from the shopper-shop grain,
    distinct coupons from the shopper-coupon grain, and likewise for shops.
    Every grain is a grouped aggregate, so a dominant shopper or shop is
    combined map-side before any shuffle."""

    def __init__(self, f: DataFrame):
        self.base = _receipt_base(f)
        self.um = _grain_sum(self.base, [S, U, M], "user_merchant_receipts")
        self.uc = _grain_sum(self.base, [S, U, C], "user_coupon_receipts")
        self.mc = _grain_sum(self.base, [S, M, C], "merchant_coupon_receipts")

    def user(self) -> DataFrame:
        """Per shopper: receipts, distinct shops, the sum of those shop ids
        (for the legacy guard) and distinct coupons."""
        by_shop = self.um.groupBy(S, U).agg(
            F.sum("user_merchant_receipts").alias("user_receipts"),
            rows().alias("user_merchants_fixed"),
            F.try_sum(M).alias("_merchant_sum"),
        )
        by_coupon = self.uc.filter(F.col(C).isNotNull()).groupBy(S, U).agg(rows().alias("user_coupons"))
        return by_shop.join(by_coupon, [S, U], "left")

    def shop(self) -> DataFrame:
        """Per shop: receipts, distinct coupons, distinct shoppers and the sum
        of those shopper ids (for the legacy guard)."""
        by_coupon = self.mc.groupBy(S, M).agg(
            F.sum("merchant_coupon_receipts").alias("merchant_receipts"),
            F.count_if(F.col(C).isNotNull()).alias("merchant_coupons"),
        )
        by_user = self.um.groupBy(S, M).agg(rows().alias("merchant_users_fixed"), F.try_sum(U).alias("_user_sum"))
        return by_coupon.join(by_user, [S, M], "left")


def _with_shopper_columns(base: DataFrame, receipts: int, columns: dict[str, Column]) -> DataFrame:
    """Add window columns whose partitions all lie within one shopper.

    They share one shuffle by shopper. The rows are already counted, so a shopper has one
    per shop, coupon and day, however many receipts were logged. The more
    ``receipts`` there are, the more tasks share them.
    """
    tasks = max(base.sparkSession.sparkContext.defaultParallelism, -(-receipts // ROWS_PER_TASK))
    return base.repartition(tasks, S, U).withColumns(columns)


def _total(*keys: str) -> Column:
    return F.sum("n").over(Window.partitionBy(S, *keys))


_SHOPPER_COUNTS = {
    "user_receipts": (U,),
    "user_coupon_receipts": (U, C),
    "user_merchant_receipts": (U, M),
    "user_day_receipts": (U, D),
    "user_coupon_day_receipts": (U, C, D),
}


def _shopper_counts() -> dict[str, Column]:
    return {name: _total(*keys) for name, keys in _SHOPPER_COUNTS.items()}


def receipt_counts(f: DataFrame) -> DataFrame:
    """Per distinct (shopper, shop, coupon, day): receipts sharing its
    shopper; shopper and coupon; shopper and shop; shopper and day; shopper,
    coupon and day; shop; shop and coupon. NULL coupon is a value."""
    out = _with_shopper_columns(_receipt_base(f), f.count(), _shopper_counts()).drop("n")
    out = null_safe_left_join(out, f.groupBy(S, M).agg(rows().alias("merchant_receipts")), [S, M])
    return null_safe_left_join(out, f.groupBy(S, M, C).agg(rows().alias("merchant_coupon_receipts")), [S, M, C])


def distinct_counts(f: DataFrame) -> DataFrame:
    """Per distinct (shopper, shop): distinct shops and coupons of the
    shopper, distinct shoppers and coupons of the shop, plus the legacy
    guarded columns, which keep a value only when the sum of the distinct ids
    equals this row's id."""
    g = _Grains(f)
    out = g.um.select(S, U, M).join(g.user(), [S, U], "left").join(g.shop(), [S, M], "left")
    return out.select(
        S,
        U,
        M,
        F.when(F.col("_merchant_sum") == F.col(M), F.col("user_merchants_fixed")).alias("user_merchants"),
        "user_merchants_fixed",
        F.coalesce("user_coupons", F.lit(0)).alias("user_coupons"),
        F.when(F.col("_user_sum") == F.col(U), F.col("merchant_users_fixed")).alias("merchant_users"),
        "merchant_users_fixed",
        F.coalesce("merchant_coupons", F.lit(0)).alias("merchant_coupons"),
    )


def _before_after(days: DataFrame) -> DataFrame:
    """Add ``before`` (minus the shopper's receipts on earlier days) and
    ``after`` to a (shopper, day) table whose ``same_day`` holds that day's
    receipts. A partition holds one row per receipt day of the shopper."""
    w = Window.partitionBy(S, U).orderBy(D)
    before = F.sum("same_day").over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum("same_day").over(w.rowsBetween(1, Window.unboundedFollowing))
    return days.select(
        "*",
        (-F.coalesce(before, F.lit(0))).alias("before"),
        F.coalesce(after, F.lit(0)).alias("after"),
    )


def receipts_before_after(f: DataFrame) -> DataFrame:
    """Per (shopper, receipt day): minus the shopper's receipts on earlier
    days, receipts that day, receipts on later days."""
    days = f.groupBy(S, U, D).agg(rows().alias("same_day"))
    return _before_after(days).select(S, U, D, "before", "same_day", "after")


def _first_last_columns(keys: list[str]) -> list[tuple[str, F.Column]]:
    """First/last receipt columns over a table with one row per day of each
    ``keys`` group."""
    w = Window.partitionBy(*keys)
    first = F.min(D).over(w)
    last = F.max(D).over(w)
    d = F.col(D)
    return [
        ("first_day", yyyymmdd(first)),
        ("last_day", yyyymmdd(last)),
        ("to_last", yyyymmdd(last) - yyyymmdd(d)),
        ("from_first", yyyymmdd(d) - yyyymmdd(first)),
        ("to_last_days", F.datediff(last, d)),
        ("from_first_days", F.datediff(d, first)),
        ("is_last", F.when(first == last, -1).when(d == last, 0).otherwise(1)),
        ("is_first", F.when(first == last, -1).when(d == first, 0).otherwise(1)),
    ]


def _first_last(days: DataFrame, keys: list[str]) -> DataFrame:
    return days.select(*keys, D, *[c.alias(n) for n, c in _first_last_columns(keys)])


def first_last_receipt(f: DataFrame) -> DataFrame:
    """Per (shopper, coupon, receipt day): first and last receipt day of the
    pair as yyyymmdd integers, distances to them as integer differences (as
    the legacy definition does) and in days, and is-first / is-last flags."""
    days = f.filter(F.col(C).isNotNull()).select(S, U, C, D).distinct()
    return _first_last(days, [S, U, C])


def _gap_columns(keys: list[str]) -> list[tuple[str, F.Column]]:
    """Days since the previous and until the next row's day within each
    ``keys`` group (one row per day); -1 when there is none."""
    w = Window.partitionBy(*keys).orderBy(D)
    return [
        ("gap_before", F.coalesce(F.datediff(F.col(D), F.lag(D).over(w)), F.lit(-1))),
        ("gap_after", F.coalesce(F.datediff(F.lead(D).over(w), F.col(D)), F.lit(-1))),
    ]


def _gaps(days: DataFrame, keys: list[str]) -> DataFrame:
    return days.select(*keys, D, *[c.alias(n) for n, c in _gap_columns(keys)])


def receipt_gaps(f: DataFrame) -> DataFrame:
    """Days since the previous and until the next receipt day of the same
    coupon by the same shopper; -1 when there is none."""
    days = f.filter(F.col(C).isNotNull()).select(S, U, C, D).distinct()
    return _gaps(days, [S, U, C])


def user_receipt_gaps(f: DataFrame) -> DataFrame:
    """Days since the shopper's previous receipt day and until the next one,
    over all coupons; -1 when there is none."""
    days = f.select(S, U, D).distinct()
    return _gaps(days, [S, U])


def _shopper_timing() -> tuple[dict[str, Column], dict[str, Column]]:
    """Receipts on other days, the nearest other days of the same coupon, and
    distinct shops and coupons, over rows that may share a day. The second
    columns build on the first."""
    number = F.unix_date(D)
    earlier, later = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    of_user, of_coupon = Window.partitionBy(S, U).orderBy(number), Window.partitionBy(S, U, C).orderBy(number)
    user = Window.partitionBy(S, U)
    first_of_shop = F.row_number().over(Window.partitionBy(S, U, M).orderBy(D, C)) == 1
    first_of_coupon = F.row_number().over(of_coupon) == 1
    return {
        "before": -F.coalesce(F.sum("n").over(of_user.rangeBetween(*earlier)), F.lit(0)),
        "after": F.coalesce(F.sum("n").over(of_user.rangeBetween(*later)), F.lit(0)),
        "gap_before": F.coalesce(F.datediff(D, F.max(D).over(of_coupon.rangeBetween(*earlier))), F.lit(-1)),
        "gap_after": F.coalesce(F.datediff(F.min(D).over(of_coupon.rangeBetween(*later)), D), F.lit(-1)),
        "_new_merchant": F.when(first_of_shop, F.col(M)),
        "_new_coupon": F.when(first_of_coupon, F.col(C)),
        **dict(_first_last_columns([S, U, C])),
    }, {
        "user_merchants_fixed": F.count("_new_merchant").over(user),
        "_merchant_sum": F.try_sum("_new_merchant").over(user),
        "user_coupons": F.count("_new_coupon").over(user),
    }


def recency_family(f: DataFrame) -> DataFrame:
    """All recency features on each distinct (shopper, coupon, shop, day) of
    ``f``. Pass the feature window (the legacy definition) or the label
    window to choose the history the features describe.

    Everything about the shopper comes from windows that share one shuffle;
    shop totals are joined. Rows without a coupon form one group per shopper here, as
    a missing coupon is one value of the history's coupon column."""
    g = _Grains(f)
    timing, distinct = _shopper_timing()
    out = _with_shopper_columns(g.base, f.count(), _shopper_counts() | timing).withColumns(distinct)
    out = out.join(g.shop(), [S, M], "left")
    out = null_safe_left_join(out, g.mc, [S, M, C])
    return out.select(
        S,
        U,
        C,
        M,
        D,
        F.col("user_receipts").alias("r_u_receipts"),
        F.col("user_coupon_receipts").alias("r_uc_receipts"),
        F.col("before").alias("r_before"),
        F.col("after").alias("r_after"),
        F.col("user_merchant_receipts").alias("r_um_receipts"),
        F.when(F.col("_merchant_sum") == F.col(M), F.col("user_merchants_fixed")).alias("r_u_merchants"),
        F.col("user_merchants_fixed").alias("r_u_merchants_fixed"),
        F.col("user_day_receipts").alias("r_ud_receipts"),
        F.col("user_coupon_day_receipts").alias("r_ucd_receipts"),
        F.coalesce("user_coupons", F.lit(0)).alias("r_u_coupons"),
        F.col("merchant_receipts").alias("r_m_receipts"),
        F.col("merchant_coupon_receipts").alias("r_mc_receipts"),
        F.when(F.col("_user_sum") == F.col(U), F.col("merchant_users_fixed")).alias("r_m_users"),
        F.col("merchant_users_fixed").alias("r_m_users_fixed"),
        F.coalesce("merchant_coupons", F.lit(0)).alias("r_m_coupons"),
        F.col("last_day").alias("r_last_day"),
        F.col("first_day").alias("r_first_day"),
        F.col("to_last").alias("r_to_last"),
        F.col("from_first").alias("r_from_first"),
        F.col("to_last_days").alias("r_to_last_days"),
        F.col("from_first_days").alias("r_from_first_days"),
        F.col("is_last").alias("r_is_last"),
        F.col("is_first").alias("r_is_first"),
        F.col("gap_before").alias("r_gap_before"),
        F.col("gap_after").alias("r_gap_after"),
    )


def receipt_history(f: DataFrame) -> list[tuple[DataFrame, list[str]]]:
    """Receipts of the window at each grain, as tables with their keys.

    They describe a receipt after the window: every value joins on the shopper,
    shop or coupon alone, since its own day never occurs in the window. Rows
    without a coupon have no history of their coupon."""
    g = _Grains(f)
    user = g.user().select(
        S,
        U,
        F.col("user_receipts").alias("r_u_receipts"),
        F.col("user_merchants_fixed").alias("r_u_merchants_fixed"),
        F.coalesce("user_coupons", F.lit(0)).alias("r_u_coupons"),
    )
    shop = g.shop().select(
        S,
        M,
        F.col("merchant_receipts").alias("r_m_receipts"),
        F.col("merchant_users_fixed").alias("r_m_users_fixed"),
        F.coalesce("merchant_coupons", F.lit(0)).alias("r_m_coupons"),
    )
    coupon = g.base.filter(F.col(C).isNotNull()).groupBy(S, U, C).agg(
        F.sum("n").alias("r_uc_receipts"), yyyymmdd(F.min(D)).alias("r_first_day"), yyyymmdd(F.max(D)).alias("r_last_day")
    )
    shop_coupon = g.mc.filter(F.col(C).isNotNull()).withColumnRenamed("merchant_coupon_receipts", "r_mc_receipts")
    return [
        (user, [S, U]),
        (g.um.withColumnRenamed("user_merchant_receipts", "r_um_receipts"), [S, U, M]),
        (coupon, [S, U, C]),
        (shop, [S, M]),
        (shop_coupon, [S, M, C]),
    ]
