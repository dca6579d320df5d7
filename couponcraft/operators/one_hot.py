"""One-hot features of sets, such as the shops where a shopper has redeemed.

A vocabulary gives every member seen in training a place. Sets then become
sparse vectors: the vocabulary's size and the places that hold a 1. Nothing is
ever as wide as the vocabulary, which may have millions of members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcraft.operators.prefix import exclusive_running_sum


def learn_vocabulary(sets: DataFrame, column: str) -> DataFrame:
    """``member`` and ``place`` (from 0, in ascending order) of every distinct member of the arrays in ``column``."""
    members = sets.select(F.explode(column).alias("member")).where("member is not null").distinct()
    return exclusive_running_sum(members.withColumn("one", F.lit(1)), [], "member", "one", "place").drop("one")


def one_hot(sets: DataFrame, keys: list[str], column: str, vocabulary: DataFrame) -> DataFrame:
    """The ``keys`` of each row with its set as a sparse vector.

    ``size`` is that of the vocabulary, ``places`` the ascending places of the
    members that it knows, and ``unknown`` the number of others. A row with an
    empty or null set has no places. ``keys`` must be unique and not null.
    """
    size = vocabulary.agg(F.count(F.lit(1)).alias("size"))
    members = sets.select(*keys, F.explode_outer(F.array_distinct(column)).alias("member"))
    placed = members.join(vocabulary, "member", "left").groupBy(*keys).agg(
        F.sort_array(F.collect_list("place")).alias("places"), F.count_if(F.col("member").isNotNull() & F.col("place").isNull()).alias("unknown")
    )
    return placed.join(F.broadcast(size)).select(*keys, "size", "places", "unknown")
