"""How far the rows to score have moved away from the newest labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponcraft.functions.calendar import day_of_week
from couponcraft.functions.terms import decimal_of, normalise_terms, off_of, threshold_of
from couponcraft.operators.windows import rows_in_windows
from couponcraft.sources.logs import TEST_SCHEMA, Tables

IDS = ("user", "merchant", "coupon")


def _described(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct ``rows`` as (``feature``, ``value``), one row each; ``history``
    holds the receipts to count per shopper, shop and coupon."""
    table = rows.select(TEST_SCHEMA.names).distinct()
    for name in IDS:
        key = f"{name}_id"
        counts = history.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(f"{name}_receipts"))
        table = table.join(counts, key, "left")
    terms = normalise_terms(F.col("discount_rate"))
    threshold, off = threshold_of(terms), off_of(terms)
    pair = threshold > 0
    features = {
        "distance": F.col("distance"),
        "rate": F.when(pair, 1 - off / threshold).otherwise(decimal_of(terms)),
        "threshold": F.when(pair, threshold),
        "off": F.when(pair, off),
        "day_of_week": day_of_week(F.col("date_received")),
    } | {f"{name}_receipts": F.col(f"{name}_receipts") for name in IDS}
    pairs = [F.struct(F.lit(n).alias("feature"), c.cast("double").alias("value")) for n, c in features.items()]
    return table.select(F.inline(F.array(*pairs)))


def feature_drift(tables: Tables, train_split: int = 2, score_split: int = 3) -> DataFrame:
    """Per feature, the share of missing values on both sides and the largest
    distance between the two cumulative distributions (Kolmogorov-Smirnov)."""
    newest = tables.plan.where(F.col("split_id") == train_split)
    scoring = tables.plan.where(F.col("split_id") == score_split)

    def history(plan: DataFrame) -> DataFrame:
        return rows_in_windows(tables.offline, plan, "feature_from", "feature_to")

    train = _described(rows_in_windows(tables.offline, newest, "label_from", "label_to"), history(newest))
    score = _described(tables.test, history(scoring))
    both = train.withColumns({"train": F.lit(1), "score": F.lit(0)}).unionByName(
        score.withColumns({"train": F.lit(0), "score": F.lit(1)})
    )
    # From here on there is one row per distinct value, not per log row.
    values = both.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("score").alias("score"))
    known = F.col("value").isNotNull()
    up_to = Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_first())
    whole = Window.partitionBy("feature")

    def share(side: str) -> F.Column:
        count = F.when(known, F.col(side)).otherwise(0)
        return F.try_divide(F.sum(count).over(up_to), F.sum(count).over(whole))

    gaps = values.withColumn("gap", F.when(known, F.abs(share("train") - share("score"))))

    def missing(side: str) -> F.Column:
        return F.try_divide(F.sum(F.when(known, 0).otherwise(F.col(side))), F.sum(side)).alias(f"{side}_missing")

    return gaps.groupBy("feature").agg(missing("train"), missing("score"), F.max("gap").alias("shift"))
