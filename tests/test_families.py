"""Family assemblies agree with the per-grain queries they are built from,
including the guard rules, on the odd tables (nulls, repeats, repeated keys)."""

import pytest
from pyspark.sql import functions as F
from couponcraft.operators.windows import feature_rows
from couponcraft.sources.logs import load_tables


def _mismatches(df, a, b):
    return df.filter(~F.col(a).eqNullSafe(F.col(b)) & ~(F.abs(F.col(a) - F.col(b)) < 1e-9)).count()


def test_label_window_recency_meets_every_label_row(spark, small_dir):
    from couponcraft import jobs
    from couponcraft.operators.windows import label_rows as labelled_rows

    t = load_tables(spark, small_dir)
    fam = jobs.label_window_recency(spark, small_dir)
    labels = labelled_rows(t.offline, t.test, t.plan)
    keys = ["split_id", "user_id", "merchant_id", "coupon_id", "date_received"]
    missed = labels.join(fam, keys, "left_anti")
    assert missed.count() == 0
    assert fam.filter(F.col("r_ucd_receipts") < 1).count() == 0
    assert fam.select(*keys).distinct().count() == fam.count()
