"""Reply trees as training conversations.

Messages that answer each other form trees. Repeated self-joins link every message
to those 1, 2, 4, ... places above it, and from these links come the paths
from root to leaf, in a number of joins that grows with the logarithm of the longest;
each path is one possible conversation. Paths are ranked by score and the chosen ones are formatted with
a turn template whose markers cannot be forged by the text of a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcraft.runtime import cut_lineage

# Markers of the template. A turn is TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and other chat templates, as first character and rest.
CONTROL = "([<\\[])(\\\\*)(\\|[a-z_]+\\|>|/?s>|/?INST\\]|</?SYS>>|/?SYS>>)"
ESCAPED = "([<\\[])\\\\(\\\\*)(\\|[a-z_]+\\|>|/?s>|/?INST\\]|</?SYS>>|/?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    A control string that already holds backslashes there gets one more, so
    ``unescape`` always restores the text.
    """
    return F.regexp_replace(text, CONTROL, "$1\\\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _keyed(table: DataFrame) -> DataFrame:
    """``tree_id`` inside a struct, which is never null, so that joins find trees without an id too."""
    return table.withColumn("tree_id", F.struct(F.col("tree_id").alias("id")))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: ``tree_id``, ``path`` (message ids), ``score``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``;
    ids are unique within a tree. A message without a parent in its tree is a
    root. Messages that only answer each other in a circle are on no path. The
    score of a path is the mean score of its messages; a null score is 0.
    Messages without a ``tree_id`` form one tree.
    """
    nodes = _keyed(messages).select(
        "tree_id", "message_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    )
    nodes = cut_lineage(nodes)
    ids = nodes.select("tree_id", F.col("message_id").alias("above"))
    # For each message, the one that stands ``reach`` places above it.
    higher = nodes.select("tree_id", "message_id", F.col("parent_id").alias("above")).join(ids, ["tree_id", "above"], "left_semi")
    answered = higher.select("tree_id", F.col("above").alias("message_id"))
    leaves = nodes.join(answered, ["tree_id", "message_id"], "left_anti")
    steps = leaves.select("tree_id", F.col("message_id").alias("leaf"), F.col("message_id").alias("at"), F.lit(0).alias("distance"))
    largest = nodes.groupBy("tree_id").count().agg(F.max("count").alias("n")).first()["n"] or 0
    reach = 1
    while not (higher := cut_lineage(higher)).isEmpty():
        if reach >= largest:
            # More places than the tree has messages: these hang on a circle.
            endless = higher.select("tree_id", F.col("message_id").alias("leaf"))
            steps = steps.join(endless, ["tree_id", "leaf"], "left_anti")
            break
        # The steps below ``reach`` are known; each leads to the one that is ``reach`` further.
        further = steps.join(higher.withColumnRenamed("message_id", "at"), ["tree_id", "at"])
        further = further.select("tree_id", "leaf", F.col("above").alias("at"), (F.col("distance") + reach).alias("distance"))
        steps = cut_lineage(steps.unionByName(further))
        doubled = higher.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("top"))
        higher = higher.join(doubled, ["tree_id", "above"]).select("tree_id", "message_id", F.col("top").alias("above"))
        reach *= 2
    scored = steps.join(nodes.select("tree_id", F.col("message_id").alias("at"), "score"), ["tree_id", "at"])
    # One group per path, which is one conversation.
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("order"), "at", "score")))
    paths = scored.groupBy("tree_id", "leaf").agg(ordered.alias("steps"))
    total = F.aggregate("steps", F.lit(0.0), lambda so_far, step: so_far + step["score"])
    return paths.select(F.col("tree_id.id").alias("tree_id"), F.col("steps.at").alias("path"), (total / F.size("steps")).alias("score"))


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Write each path as one text: ``tree_id``, ``path``, ``formatted``, ``loss_spans``.

    ``messages`` adds ``role`` and ``text``. ``loss_spans`` are the (start,
    length) spans, in code points, of the assistant texts, on which a model is
    to be trained. A null role or text counts as empty.
    """
    steps = _keyed(paths).select("tree_id", "path", F.posexplode("path").alias("step", "message_id"))
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    turns = _keyed(messages).select(
        "tree_id", "message_id", head.alias("head"), body.alias("body"), (F.col("role") == "assistant").alias("trained")
    )
    whole = (
        steps.join(turns, ["tree_id", "message_id"])
        .groupBy("tree_id", "path")
        .agg(F.sort_array(F.collect_list(F.struct("step", "head", "body", "trained"))).alias("turns"))
    )

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        span = F.struct(begin.alias("start"), F.length(turn["body"]).alias("length"))
        spans = F.when(turn["trained"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((begin + F.length(turn["body"]) + len(END)).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return whole.select(
        F.col("tree_id.id").alias("tree_id"),
        "path",
        text.alias("formatted"),
        F.aggregate("turns", start, step, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, "<\\|end\\|>"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        at = F.instr(piece, TEXT)
        role = F.substring(piece, len(TURN) + 1, at - 1 - len(TURN))
        text = F.substring(piece, at + len(TEXT), F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask as an array, unescaped."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def conversations_from_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format the best ``branches`` paths of every tree (all if None).

    Paths rank by score, then by length (longer first), then by their message
    ids. Returns ``tree_id``, ``path``, ``formatted`` and ``loss_spans``.
    """
    paths = root_to_leaf_paths(messages)
    if branches is not None:
        rank = F.struct((-F.col("score")).alias("a"), (-F.size("path")).alias("b"), F.col("path"))
        best = paths.groupBy("tree_id").agg(F.slice(F.sort_array(F.collect_list(rank)), 1, branches).alias("best"))
        paths = best.select("tree_id", F.explode(F.transform("best", lambda r: r["path"])).alias("path"))
    return format_paths(messages, paths)
