"""Approximate distinct counts from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: relative standard error about 1.04 / 2**(14/2) = 0.8 %.
HLL_LG_CONFIG_K = 14


def approx_merchant_distinct_users(offline: DataFrame, online: DataFrame, lg_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct shoppers per shop over both logs together.

    Sketches are built map-side per shop and merged, so a busy shop costs one
    small sketch per task instead of a shuffle of its shoppers; a shopper
    present in both logs hashes to the same value and counts once. Small
    counts are exact (the sketch keeps an explicit list until it fills).
    """
    pairs = offline.select("merchant_id", "user_id").unionByName(online.select("merchant_id", "user_id"))
    return pairs.groupBy("merchant_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users")
    )
