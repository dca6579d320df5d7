"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcraft.runtime import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``root``, one row per node that is not the smallest of its component.

    Two steps alternate until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both are an
    aggregation and a join, so a node with very many neighbours is combined
    before the shuffle and split by the join; the number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = cut_lineage(least.select("node", F.col("least").alias("root")).unionByName(smaller).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges
