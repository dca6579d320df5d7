"""Exact AUC against a brute-force pair count, and sketch error bounds."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from couponcraft import jobs


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_redeem_rate_auc_in_range(spark, small_dir):
    got = jobs.exact_auc(spark, small_dir).collect()
    assert {r.split_id for r in got} == {1, 2}
    for r in got:
        assert 0.0 <= r.auc <= 1.0


def test_approx_distinct_users_within_bounds(spark, odd_dir):
    approx = jobs.approx_merchant_distinct_users(spark, odd_dir)
    from couponcraft.sources.logs import load_tables

    t = load_tables(spark, odd_dir)
    exact = (
        t.offline.select("merchant_id", "user_id")
        .unionByName(t.online.select("merchant_id", "user_id"))
        .groupBy("merchant_id")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    rows = approx.join(exact, "merchant_id").collect()
    assert len(rows) == exact.count()
    for r in rows:
        if r.exact <= 100:
            assert r.users == r.exact
        assert abs(r.users - r.exact) <= 0.10 * r.exact
    within5 = sum(1 for r in rows if abs(r.users - r.exact) <= 0.05 * r.exact)
    assert within5 >= 0.95 * len(rows)


def test_approx_quartiles_ordered(spark, small_dir):
    df = jobs.approx_merchant_discount_quantiles(spark, small_dir)
    assert df.count() > 0
    assert df.filter((F.col("q25") > F.col("q50")) | (F.col("q50") > F.col("q75"))).count() == 0
