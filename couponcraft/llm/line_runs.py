"""Removal of line runs that repeat an earlier passage of the corpus.

The corpus is read as sequences of line ids. Prefix doubling names, for every
position, the run of its next 1, 2, 4, ... lines: a run of 2k lines is named by
the names of its two halves. Names are 64-bit fingerprints instead of ranks, so
suffixes that share a prefix, the intervals of the suffix array, are found by
grouping equal names over the whole corpus, without a global sort. Of every
group the first copy stays and the later ones are deleted.

A run counts only if it is long enough, so short lines that recur by nature
("Yes.") stay unless they belong to a longer repeated run. Every repeated run,
however long, is covered by the shortest ones that are long enough and begin or
end at its lines. So doubling can stop once names reach that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcraft.llm.text import BREAK_CHARS, LAST_ID, let
from couponcraft.runtime import cut_lineage

# A run is long enough with this many characters. No line is empty, so it never needs more lines than that.
MIN_CHARS = 20


def _doubled(names: Column, step: int) -> Column:
    """Names of runs of 2 * step lines from those of step lines; null past the end."""
    return F.transform(
        names,
        lambda name, i: F.when(F.get(names, i + step).isNotNull(), F.xxhash64(name, F.get(names, i + step))),
    )


def _lines_needed(sizes: Column, min_chars: int) -> Column:
    """How many of the first lines make a run long enough; null if there are too few."""
    start = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("lines"))

    def step(state: Column, size: Column) -> Column:
        more = F.struct((state["chars"] + size).alias("chars"), (state["lines"] + 1).alias("lines"))
        return F.when(state["chars"] < min_chars, more).otherwise(state)

    return F.aggregate(sizes, start, step, lambda state: F.when(state["chars"] >= min_chars, state["lines"]))


def run_names(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Named runs that are just long enough: ``doc``, ``name``, ``first``, ``last``.

    ``docs`` has ``doc`` and ``lines``, an array of (``id``, ``size``). From
    each line the shortest run that is long enough starts, and another one ends
    there. Such runs inside a maximal repeat cover all of its lines, so they
    are all that has to be compared.
    """
    table = docs.select(
        "doc", F.transform("lines", lambda x: x["size"]).alias("sizes"), F.transform("lines", lambda x: x["id"]).alias("names_1")
    )
    levels = [1]
    while 2 * levels[-1] <= min_chars:
        step = levels[-1]
        table = table.withColumn(f"names_{2 * step}", _doubled(F.col(f"names_{step}"), step))
        levels.append(2 * step)

    def run(first: Column, size: Column) -> Column:
        """Two overlapping runs of a power of two of lines name a run of any length."""
        name = F.lit(None).cast("long")
        for step in levels:
            names = F.col(f"names_{step}")
            both = F.xxhash64(F.get(names, first), F.get(names, first + size - step), size)
            name = F.when(size >= step, both) if step == 1 else F.when(size < step, name).otherwise(both)
        return F.struct(name.alias("name"), first.cast("int").alias("first"), (first + size - 1).cast("int").alias("last"))

    def ahead(size: Column, i: Column) -> Column:
        more = let(_lines_needed(F.slice("sizes", i + 1, min_chars), min_chars), lambda n: F.when(n.isNotNull(), run(i, n)))
        return F.when(size >= min_chars, run(i, F.lit(1))).otherwise(more)

    def behind(size: Column, i: Column) -> Column:
        begin = F.greatest(i + 2 - min_chars, F.lit(1))
        back = F.reverse(F.slice("sizes", begin, i + 2 - begin))
        more = let(_lines_needed(back, min_chars), lambda n: F.when(n.isNotNull(), run(i - n + 1, n)))
        return F.when(size < min_chars, more)

    runs = F.concat(F.transform("sizes", ahead), F.transform("sizes", behind))
    return table.select("doc", F.inline(F.filter(runs, lambda r: r.isNotNull())))


def later_copies(runs: DataFrame) -> DataFrame:
    """Of named runs, those whose content stands earlier, by ``doc`` and then position."""
    firsts = (
        runs.groupBy("name")
        .agg(F.min(F.struct("doc", "first")).alias("earliest"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    return runs.join(firsts, "name").where(F.struct("doc", "first") > F.col("earliest")).select("doc", "first", "last")


def remove_repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Delete later copies of line runs from ``docs`` (``doc_id``, ``text``, any others).

    Every input row comes back with its own columns and, in the struct column
    ``runs``: ``n_removed``, ``removed`` (line numbers, from 0) and ``text``
    (the lines left). An input column called ``runs`` is replaced.

    Earlier means a smaller ``doc_id``, then an earlier line; rows without an
    id come last. Rows that share both id and text are one document and are
    treated alike. A null text has no lines and becomes an empty text. Blank
    lines are never compared nor removed.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("content"))
    size = lambda line: F.length(F.btrim(line, F.lit(BREAK_CHARS)))
    named = F.transform(F.split(text, "\n"), lambda line: F.struct(F.xxhash64(line).alias("id"), size(line).alias("size")))
    lines = docs.select(key.alias("doc"), F.filter(named, lambda x: x["size"] > 0).alias("lines"))
    runs = cut_lineage(run_names(lines, min_chars))
    copies = later_copies(runs).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def without(every: Column) -> Column:
        numbers = F.filter(F.transform(every, lambda line, i: F.when(size(line) > 0, i)), lambda i: i.isNotNull())
        hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
        removed = let(numbers, lambda at: F.sort_array(F.transform(hit, lambda i: F.get(at, i))))
        left = lambda gone: F.array_except(F.sequence(F.lit(0), F.size(every) - 1), gone)
        return let(
            removed,
            lambda gone: F.struct(
                F.size(gone).cast("long").alias("n_removed"),
                gone.alias("removed"),
                F.array_join(F.transform(left(gone), lambda i: F.get(every, i)), "\n").alias("text"),
            ),
        )

    # The input row travels as one struct, so its column names cannot clash.
    rows = docs.drop("runs").select(key.alias("doc"), text.alias("text"), F.struct("*").alias("row"))
    untouched = F.struct(
        F.lit(0).cast("long").alias("n_removed"), F.array().cast("array<int>").alias("removed"), F.col("text").alias("text")
    )
    result = F.when(F.col("spans").isNull(), untouched).otherwise(let(F.split("text", "\n"), without))
    return rows.join(copies, "doc", "left").select("row", result.alias("runs")).select("row.*", "runs")
