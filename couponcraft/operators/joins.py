"""Join helpers for feature assembly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def rows_among(left: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``left`` whose ``keys`` occur in ``wanted``, where NULL matches NULL."""
    w = wanted.select(*[wanted[k].alias(f"__w_{k}") for k in keys])
    return left.join(w, reduce(lambda a, b: a & b, [left[k].eqNullSafe(w[f"__w_{k}"]) for k in keys]), "left_semi")


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL (``<=>``).

    Terms-derived keys such as the spend threshold are NULL for every
    direct-rate coupon, and those rows must still meet their group. The
    null-safe condition still plans as a hash or sort-merge equi-join.
    """
    r = right.select(*[right[k].alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    joined = left.join(r, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in keys])
