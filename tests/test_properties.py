"""Laws that hold between queries on the small tables and the odd copy."""

import pytest
from pyspark.sql import functions as F

from couponcraft import jobs
from couponcraft.operators.windows import label_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_pair_counts_add_up(spark, data_dir):
    df = jobs.user_coupon_counts(spark, data_dir)
    bad = df.filter(F.col("receipts") != F.coalesce("unused", F.lit(0)) + F.coalesce("redeemed", F.lit(0)))
    assert bad.count() == 0


def test_redeemed_share_of_user_sums_to_one(spark, data_dir):
    df = jobs.user_merchant_shares(spark, data_dir)
    sums = df.groupBy("split_id", "user_id").agg(F.sum("redeemed_of_user").alias("s")).filter(F.col("s").isNotNull())
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_before_same_after_law(spark, data_dir):
    around = jobs.receipts_before_after(spark, data_dir)
    users = jobs.user_counts(spark, data_dir).select("split_id", "user_id", "receipts")
    bad = around.join(users, ["split_id", "user_id"]).filter(
        F.col("after") + F.col("same_day") - F.col("before") != F.col("receipts")
    )
    assert bad.count() == 0


def test_user_merchant_redeemed_law(spark, data_dir):
    df = jobs.user_merchant_redeemed(spark, data_dir)
    bad = (
        df.groupBy("split_id", "user_id")
        .agg(F.sum("pair_redeemed").alias("s"), F.first("user_redeemed").alias("u"))
        .filter(F.col("s") != F.col("u"))
    )
    assert bad.count() == 0
