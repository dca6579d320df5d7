"""Split windows: which log rows serve which split, as what.

A split plan row names a feature window, a label window and an online
window (inclusive day ranges). Windows of different splits overlap, so one
log row can serve several splits. Rather than a range (theta) join, each
window is expanded into its days and the log is joined to that small
``(split_id, day)`` table on the day: an equi-join that plans as a broadcast
hash join once the day table's size is checked. The overall day range is also
applied as a plain filter, which reaches the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcraft.functions.labels import redemption_label
from couponcraft.functions.terms import (
    is_threshold_of,
    normalise_terms,
    off_of,
    rate_of,
    threshold_of,
)
from couponcraft.runtime import bounded_broadcast

# Upper bound on (split, day) pairs for broadcasting the window table.
MAX_BROADCAST_WINDOW_DAYS = 500_000
# Upper bound on split plan rows for broadcasting them.
MAX_BROADCAST_PLAN_ROWS = 100_000


def window_days(plan: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row per split and day of its ``[lo, hi]`` window."""
    return plan.filter(F.col(lo) <= F.col(hi)).select(
        "split_id", F.explode(F.sequence(F.col(lo), F.col(hi))).alias("window_day")
    )


def _join_days(log: DataFrame, days: DataFrame, date_col: str) -> DataFrame:
    """Join ``log`` to a window-day table on ``date_col``: the overall day
    range is applied first as a plain filter (it reaches the Parquet scan),
    and the day table is broadcast once its row count is checked."""
    stats = days.agg(
        F.count(F.lit(1)).alias("n"), F.min("window_day").alias("first"), F.max("window_day").alias("last")
    ).first()
    if stats["n"] == 0:
        pruned = log.filter(F.lit(False))
    else:
        pruned = log.filter(F.col(date_col).between(F.lit(stats["first"]), F.lit(stats["last"])))
    side = F.broadcast(days) if stats["n"] <= MAX_BROADCAST_WINDOW_DAYS else days
    return pruned.join(side, pruned[date_col] == side["window_day"]), pruned


def rows_in_windows(log: DataFrame, plan: DataFrame, lo: str, hi: str, date_col: str = "date_received") -> DataFrame:
    """Tag each ``log`` row with every split whose ``[lo, hi]`` window holds
    its ``date_col``. NULL dates fall outside every window."""
    joined, pruned = _join_days(log, window_days(plan, lo, hi), date_col)
    return joined.select("split_id", *[pruned[c] for c in log.columns])


def rows_by_window(log: DataFrame, plan: DataFrame, lo: str, hi: str, date_col: str = "date_received") -> DataFrame:
    """Tag each ``log`` row with every distinct ``[lo, hi]`` window of the
    plan holding its ``date_col`` (columns ``window_from``, ``window_to``).
    Splits sharing one window share its rows: aggregate by window, then
    ``to_splits`` hands each result to every split with that window."""
    windows = plan.filter(F.col(lo) <= F.col(hi)).select(
        F.col(lo).alias("window_from"), F.col(hi).alias("window_to")
    ).distinct()
    days = windows.select(
        "window_from", "window_to", F.explode(F.sequence("window_from", "window_to")).alias("window_day")
    )
    joined, pruned = _join_days(log, days, date_col)
    return joined.select("window_from", "window_to", *[pruned[c] for c in log.columns])


def rows_with_splits(log: DataFrame, plan: DataFrame, lo: str, hi: str, date_col: str = "date_received") -> DataFrame:
    """Each ``log`` row of any ``[lo, hi]`` window once, with ``splits``: the ids
    of all splits whose window holds its ``date_col``. Days in the same splits
    can be aggregated together before the result is handed to each split."""
    days = window_days(plan, lo, hi).groupBy("window_day").agg(F.sort_array(F.collect_set("split_id")).alias("splits"))
    joined, pruned = _join_days(log, days, date_col)
    return joined.select("splits", *[pruned[c] for c in log.columns])


def to_splits(by_window: DataFrame, plan: DataFrame, lo: str, hi: str) -> DataFrame:
    """Replace ``window_from``/``window_to`` by the ``split_id`` of every
    split whose ``[lo, hi]`` window it is. The plan side is configuration,
    broadcast after a size check."""
    splits = plan.select("split_id", F.col(lo).alias("window_from"), F.col(hi).alias("window_to"))
    rest = [c for c in by_window.columns if c not in ("window_from", "window_to")]
    return by_window.join(bounded_broadcast(splits, MAX_BROADCAST_PLAN_ROWS), ["window_from", "window_to"]).select("split_id", *rest)


def with_terms(df: DataFrame) -> DataFrame:
    """Add the normalised terms text and its parsed fields."""
    t = normalise_terms(F.col("discount_rate"))
    return df.withColumn("terms", t).select(
        "*",
        rate_of(F.col("terms")).alias("rate"),
        threshold_of(F.col("terms")).alias("threshold"),
        off_of(F.col("terms")).alias("off"),
        is_threshold_of(F.col("terms")).alias("is_threshold"),
    )


def feature_rows(offline: DataFrame, plan: DataFrame) -> DataFrame:
    """Offline rows of every split's feature window, with parsed terms."""
    return with_terms(rows_in_windows(offline, plan, "feature_from", "feature_to"))


def online_rows(online: DataFrame, plan: DataFrame) -> DataFrame:
    """Online rows of every split's online window."""
    return rows_in_windows(online, plan, "online_from", "online_to")


def offline_label_rows(offline: DataFrame, plan: DataFrame) -> DataFrame:
    """Offline rows of the label windows of splits labelled from the offline log."""
    labelled = plan.filter(F.col("label_source") == "offline_log")
    return rows_in_windows(offline, labelled, "label_from", "label_to")


def test_split_rows(test: DataFrame, plan: DataFrame) -> DataFrame:
    """Every rows-to-score row, tagged with each split that scores the test log.

    A plan is short as a rule, so the ids are read once and each row is tagged
    by exploding them: no join, and no row leaves its partition. A plan with
    more scoring splits than may be broadcast is exploded from its own table.
    """
    scoring = plan.filter(F.col("label_source") == "test_log").select("split_id").distinct()
    ids = sorted(r["split_id"] for r in scoring.limit(MAX_BROADCAST_PLAN_ROWS + 1).collect())
    if not ids:
        return test.select(F.lit(None).cast("bigint").alias("split_id"), *test.columns).filter(F.lit(False))
    if len(ids) > MAX_BROADCAST_PLAN_ROWS:
        keyed = scoring.withColumn("source", F.lit("test_log"))
        return test.withColumn("source", F.lit("test_log")).join(keyed, "source").select("split_id", *test.columns)
    split_id = F.explode(F.array(*[F.lit(i).cast("bigint") for i in ids])).alias("split_id")
    return test.select(split_id, *test.columns)


def label_rows(offline: DataFrame, test: DataFrame, plan: DataFrame) -> DataFrame:
    """Distinct rows to label or score per split, with the redemption label.

    Offline-labelled splits keep ``date`` and get the label; scoring splits
    have NULL ``date`` and ``label``. Repeated input rows give one row.
    """
    keys = ["split_id", "user_id", "merchant_id", "coupon_id", "date_received"]
    labelled = (
        offline_label_rows(offline, plan)
        .select(*keys, "date")
        .distinct()
        .withColumn("label", redemption_label(F.col("date"), F.col("date_received")))
    )
    scoring = (
        test_split_rows(test, plan)
        .select(*keys)
        .distinct()
        .withColumn("date", F.lit(None).cast("date"))
        .withColumn("label", F.lit(None).cast("int"))
    )
    return labelled.unionByName(scoring)


def split_window_sizes(offline: DataFrame, online: DataFrame, test: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows and distinct users of each split's feature, label and online windows."""

    def sizes(df: DataFrame, role: str) -> DataFrame:
        return df.groupBy("split_id").agg(
            F.lit(role).alias("role"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
        )

    feature = rows_in_windows(offline.select("user_id", "date_received"), plan, "feature_from", "feature_to")
    label_off = offline_label_rows(offline.select("user_id", "date_received"), plan)
    label_test = test_split_rows(test.select("user_id"), plan)
    onl = rows_in_windows(online.select("user_id", "date_received"), plan, "online_from", "online_to")
    # Splits whose window holds no rows still get a row with zero counts.
    roles = plan.select(
        "split_id", F.explode(F.array(F.lit("feature"), F.lit("label"), F.lit("online"))).alias("role")
    )
    counted = (
        sizes(feature, "feature")
        .unionByName(sizes(label_off.select("split_id", "user_id").unionByName(label_test), "label"))
        .unionByName(sizes(onl, "online"))
    )
    return (
        roles.join(counted, ["split_id", "role"], "left")
        .select(
            "split_id",
            "role",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("users", F.lit(0)).alias("users"),
        )
    )
