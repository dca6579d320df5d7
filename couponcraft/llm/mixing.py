"""Mixing sources to target weights by entropy balancing.

Each source is to supply a given number of words. Among all document rates that
do so, entropy balancing takes those closest to leaving the corpus as it is:
rates tilted exponentially by document size, bounded by the most copies allowed.
The tilt of each source is the solution of a convex dual problem, found by
Newton steps over the size histogram of the corpus; rates are then rounded to
whole copies so that the sum of each source stays on target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from couponcraft.runtime import bounded_broadcast, cut_lineage

MAX_COPIES = 2
WEIGHTS = (3.0, 1.0, 2.0)
# Documents of one source and size are numbered in this many parts at a time.
PARTS = 64
REPAIRS = 4


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Share out words among sources: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in order of their names, null
    last, take ``weights`` in turn and share ``share`` times all words by
    weight. No source gets more than MAX_COPIES times its words; what it leaves
    is shared again by weight among the others.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = table.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    table = table.withColumn("most", F.col("source_size") * float(MAX_COPIES))
    # Sources fill up in order of limit by weight; each is held against what is
    # left for it and those after it.
    whole = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", left / open_weight)
    full = F.col("level") * F.col("weight") >= F.col("most")
    level = F.min(F.when(~full, F.struct(F.col("most") / F.col("weight"), F.col("level").alias("level")))).over(whole)["level"]
    target = F.when(full, F.col("most")).otherwise(level * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, relative_size: Column) -> Column:
    """Expected copies: 1 without tilt, between 0 and MAX_COPIES."""
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(-tilt * relative_size))


def tilts(histogram: DataFrame, sources: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Solve for the tilt of every source: ``sources`` with ``mean_size`` and ``tilt`` added.

    ``histogram`` has ``key``, ``size`` and ``n``; ``sources`` has ``key``,
    ``source_size`` and ``target``. A null tilt means MAX_COPIES of every
    document. From a tilt of 0 the Newton steps approach the solution from one
    side, so they need no line search.
    """
    means = histogram.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
    full = F.col("target") >= F.col("source_size") * (MAX_COPIES * (1 - tolerance))
    state = sources.join(means, "key").withColumn("tilt", F.when(~full, F.lit(0.0)))
    state = cut_lineage(state.withColumn("error", F.lit(1.0)))
    while True:
        relative = F.col("size") / F.col("mean_size")
        rate = _rate(F.col("tilt"), relative)
        words = F.col("size") * F.col("n")
        sums = (
            histogram.where("size > 0")
            .join(bounded_broadcast(state.where("tilt is not null")), "key")
            .groupBy("key")
            .agg(
                F.sum(words * rate).alias("value"),
                F.sum(words * relative * rate * (1 - rate / MAX_COPIES)).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("value")
        # Every step reads the state twice, so its plan would double without a cut.
        state = cut_lineage(
            state.drop("error")
            .join(sums, "key", "left")
            .withColumn("error", F.coalesce(F.abs(gap) / F.col("source_size"), F.lit(0.0)))
            .withColumn("tilt", F.when(F.col("slope") > 0, F.col("tilt") + gap / F.col("slope")).otherwise(F.col("tilt")))
            .drop("value", "slope")
        )
        if not state.where(F.col("error") > tolerance).limit(1).count():
            return state.drop("error")


def mix(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Choose how many copies of each document the mixture takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (long, 0 or more); other
    columns are ignored. Returns one row per input row: these three,
    ``source_size``, ``target`` and ``copies`` (0 to MAX_COPIES). The result
    depends on the rows alone, not on their order or partitioning.

    Rows without a source form one of their own. Repeated rows count each, and
    together get their share of copies. Documents without words change no sum
    and are taken once.
    """
    sizes = cut_lineage(sizes.select("doc_id", "source", "size"))
    sources = cut_lineage(
        source_targets(sizes, share, weights).withColumn("key", F.struct(F.col("source").isNull(), F.coalesce("source", F.lit(""))))
    )
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    key = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    rows = sizes.select("doc_id", "source", "size", key.alias("key"), part.alias("part"))
    parts = cut_lineage(rows.groupBy("key", "size", "part").agg(F.count(F.lit(1)).alias("n")))
    histogram = cut_lineage(parts.groupBy("key", "size").agg(F.sum("n").alias("n")))
    solved = tilts(histogram, sources)

    # Documents stand in line by size. Each takes as many copies as whole
    # numbers are passed by the running sum of rates at its place, so the sum
    # of copies, and of words, never strays from the sum of rates.
    rated = histogram.join(solved, "key").withColumn(
        "rate",
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("tilt").isNull(), float(MAX_COPIES))
        .otherwise(_rate(F.col("tilt"), F.col("size") / F.col("mean_size"))),
    )
    sooner = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.coalesce(F.sum(F.when(F.col("size") > 0, F.col("n") * F.col("rate"))).over(sooner), F.lit(0.0))
    rated = rated.withColumn("passed", passed).select("key", "size", "rate", "passed", "source_size", "target")
    sooner = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = parts.withColumn("before", F.coalesce(F.sum("n").over(sooner), F.lit(0))).drop("n").join(rated, ["key", "size"])
    number = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("doc_id"))
    placed = rows.withColumn("number", number).join(places, ["key", "size", "part"])
    end = F.col("passed") + F.lit(0.5) + (F.col("before") + F.col("number")) * F.col("rate")
    begin = F.col("passed") + F.lit(0.5) + (F.col("before") + F.col("number") - 1) * F.col("rate")
    copies = F.when(F.col("rate").isin(1.0, float(MAX_COPIES)), F.col("rate")).otherwise(F.floor(end) - F.floor(begin))
    place = (F.col("before") + F.col("number")).alias("place")
    copies = F.least(copies, F.lit(MAX_COPIES)).cast("int").alias("copies")
    taken = placed.select("doc_id", "source", "key", "size", place, "source_size", "target", copies)
    return _repaired(taken).select("doc_id", "source", "size", "source_size", "target", "copies")


def _repaired(taken: DataFrame) -> DataFrame:
    """Close what rounding left open, one document per source at a time.

    In a small source a single long document can weigh more than the error
    allowed. Each pass adds or drops one copy of the document whose size comes
    closest to the gap. ``size`` and ``place`` tell the rows of a source apart,
    also those that are equal otherwise.
    """
    taken = cut_lineage(taken)
    row = ["key", "size", "place"]
    changes = taken.select(*row, F.lit(0).alias("change")).limit(0)
    gaps = taken.groupBy("key").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    for _ in range(REPAIRS):
        gaps = cut_lineage(gaps)
        # One row per source, and one per source and pass.
        free = taken.join(bounded_broadcast(changes), row, "left_anti").join(bounded_broadcast(gaps), "key")
        up = F.col("gap") > 0
        usable = (F.col("size") > 0) & F.when(up, F.col("copies") < MAX_COPIES).otherwise(F.col("copies") > 0)
        rest = F.abs(F.abs("gap") - F.col("size"))
        best = (
            free.where(usable & (rest < F.abs("gap")))
            .groupBy("key")
            .agg(F.min(F.struct(rest.alias("rest"), "doc_id", "size", "place", F.when(up, 1).otherwise(-1).alias("change"))).alias("best"))
            .select("key", "best.size", "best.place", "best.change")
        )
        best = cut_lineage(best)
        changes = changes.unionByName(best)
        gaps = gaps.join(best, "key", "left").select(
            "key", (F.col("gap") - F.coalesce(F.col("size") * F.col("change"), F.lit(0))).alias("gap")
        )
    return taken.join(bounded_broadcast(changes), row, "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0))
    ).drop("change")
