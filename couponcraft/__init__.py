"""Coupon redemption features, labels and models on Spark.

The library reads offline coupon logs, online action logs and a split plan,
cuts them into feature, label and online windows, computes behavioural
features at shopper, shop, coupon and pair grain, assembles labelled training
tables, and trains and scores a boosted-tree redemption model. All feature
work is DataFrame code: grouped aggregates, null-safe joins and window
functions over day-aggregated tables.
"""
