"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes, for each of its 64 bits, the majority over the hashes of
a text's word shingles, so similar texts differ in few bits. Fingerprints
within a few bits of each other are found by joining a binary trie with
itself: pairs of nodes are followed down together, their differing bits are
added up, and a pair is dropped as soon as it has more than allowed.

To spread the trie over a cluster, the bits are cut into one block more than
may differ. Two fingerprints that are close agree on at least one block, so
each block in turn is put on top and its values are the subtries that tasks
work on. Subtries that are too large are cut into pairs of deeper nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcraft.llm.components import connected_components
from couponcraft.llm.text import LAST_ID
from couponcraft.runtime import cut_lineage

BITS = 64
HASH_SEED = 42
# Most fingerprints that one subtrie, or pair of subtries, may hold.
NODE_SIZE = 20_000
SPLIT_BITS = 6


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text, as an unsigned 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for begin in range(0, len(hashes), 1 << 15):
        octets = hashes[begin : begin + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of_texts(text)


def _rotated(bits: Column, by: int) -> Column:
    return bits if by == 0 else F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, BITS - by))


def _subtries(prints: DataFrame, max_bits: int, node_size: int) -> DataFrame:
    """Rows (``bits``, ``id``, ``depth``, ``differ``, ``node``): members of subtrie pairs.

    ``bits`` starts with the block on top. A pair of nodes at ``depth`` is named
    by its smaller prefix ``node`` and by the bits ``differ`` in which the other
    one is different; ``differ`` is 0 for a subtrie that is joined with itself.
    """
    blocks = max_bits + 1
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    tops = F.array(
        *[
            F.struct(_rotated(F.col("bits"), cuts[k]).alias("bits"), F.lit(k).alias("block"), F.lit(cuts[k + 1] - cuts[k]).alias("depth"))
            for k in range(blocks)
        ]
    )
    rows = prints.select("id", F.inline(tops)).withColumn("differ", F.lit(0).cast("long"))
    prefix = F.expr(f"shiftrightunsigned(bits, {BITS} - depth)")
    rows = rows.withColumn("node", F.least(prefix, prefix.bitwiseXOR(F.col("differ"))))
    key = ["block", "depth", "differ", "node"]
    done = None
    while True:
        large = cut_lineage(rows.groupBy(key).count().where(F.col("count") > node_size).drop("count"))
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, key, "left_anti")
        done = small if done is None else done.unionByName(small)
        masks = F.array(*[F.lit(m).cast("long") for m in range(1 << SPLIT_BITS) if m.bit_count() <= max_bits])
        rows = (
            rows.join(large, key)
            .withColumn("mask", F.explode(masks))
            .withColumn("differ", F.shiftleft("differ", SPLIT_BITS).bitwiseOR(F.col("mask")))
            .where(F.bit_count("differ") <= max_bits)
            .withColumn("depth", F.col("depth") + SPLIT_BITS)
            .drop("mask", "node")
        )
        rows = cut_lineage(rows.withColumn("node", F.least(prefix, prefix.bitwiseXOR(F.col("differ")))))


def close_pairs(bits: np.ndarray, starts: np.ndarray, depth: int, differ: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of fingerprints at most ``max_bits`` bits apart.

    ``bits`` holds groups that begin at ``starts``, each sorted. A group is a
    subtrie at ``depth`` (``differ`` 0), or two that differ in ``differ``. All
    groups are walked down together, one bit at a time.
    """
    ends = np.append(starts[1:], len(bits))
    spent = np.full(len(starts), differ.bit_count(), dtype=np.int8)
    if differ:
        tops = bits >> np.uint64(BITS - depth)
        first = np.concatenate(([0], np.cumsum(tops == np.repeat(tops[starts], ends - starts))))
        middle = starts + first[ends] - first[starts]
        nodes = np.stack([starts, middle, middle, ends])
    else:
        nodes = np.stack([starts, ends, starts, ends])
    left, right = [], []
    for bit in range(BITS - depth - 1, -2, -1):
        a0, a1, b0, b1 = nodes
        same = a0 == b0
        alive = np.where(same, a1 - a0 > 1, (a1 > a0) & (b1 > b0)) & (spent <= max_bits)
        single = alive & ~same & (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
        left.append(i[near])
        right.append(j[near])
        keep = alive & ~single
        nodes, spent = nodes[:, keep], spent[keep]
        if bit < 0 or not len(spent):
            break
        a0, a1, b0, b1 = nodes
        same = a0 == b0
        ones = np.concatenate(([0], np.cumsum((bits >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = ~same
        nodes = np.concatenate(
            [
                np.stack([a0, am, b0, bm]),
                np.stack([am, a1, bm, b1]),
                np.stack([a0, am, bm, b1]),
                np.stack([am, a1, b0, bm])[:, other],
            ],
            axis=1,
        )
        spent = np.concatenate([spent, spent, spent + 1, spent[other] + 1])
    return np.concatenate(left), np.concatenate(right)


def _forest(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For every position the smallest one it is linked to, over any number of links."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[i], root[j])
        changed = root.copy()
        np.minimum.at(changed, i, least)
        np.minimum.at(changed, j, least)
        np.minimum.at(changed, root[i], least)
        np.minimum.at(changed, root[j], least)
        changed = changed[changed]
        if (changed == root).all():
            return root
        root = changed


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what is close in each subtrie; rows come sorted by subtrie, then bits."""
    rest: pa.Table | None = None

    def linked(table: pa.Table) -> pa.RecordBatch:
        columns = {c: table[c].to_numpy() for c in ("id", "bits", "block", "depth", "differ", "node")}
        bits = columns["bits"].view(np.uint64)
        found: list[np.ndarray] = []
        shape = np.stack([columns["depth"].astype(np.int64), columns["differ"]])
        for depth, differ in np.unique(shape, axis=1).T:
            rows = np.flatnonzero((shape[0] == depth) & (shape[1] == differ))
            group = np.stack([columns["block"][rows].astype(np.int64), columns["node"][rows]])
            starts = np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0)))
            own = bits[rows]
            # Signed order puts set top bits first; within a group they are equal or sorted here.
            order = np.lexsort((own, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))))
            i, j = close_pairs(own[order], starts, int(depth), int(differ), max_bits)
            root = _forest(len(rows), i, j)
            member = np.flatnonzero(root != np.arange(len(rows)))
            ids = columns["id"][rows][order]
            found.append(np.stack([ids[member], ids[root[member]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.record_batch({"a": a, "b": b})

    for batch in batches:
        table = pa.table(batch) if rest is None else pa.concat_tables([rest, pa.table(batch)])
        if not table.num_rows:
            continue
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("block", "depth", "differ", "node")])
        breaks = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        cut = int(breaks[-1]) + 1 if len(breaks) else 0
        rest = table.slice(cut)
        if cut:
            yield linked(table.slice(0, cut))
    if rest is not None and rest.num_rows:
        yield linked(rest)


def close_fingerprints(prints: DataFrame, max_bits: int = 2, node_size: int = NODE_SIZE) -> DataFrame:
    """Link fingerprints at most ``max_bits`` bits apart: ``a``, ``b``.

    ``prints`` has ``bits`` (distinct longs) and ``id``. The links connect all
    that is close, directly or over others, without listing every pair.
    """
    key = ["block", "depth", "differ", "node"]
    rows = _subtries(prints, max_bits, node_size)
    dealt = rows.repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are close, directly or over others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``bits`` (the fingerprint as a long) and
    ``component_id``, the smallest ``doc_id`` of its group.

    Texts that are null, empty or blank have fingerprint 0 and form a group like
    any other. Repeated rows fall into the same group. Rows without an id count
    as the largest id.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("bits")))
    prints = marked.groupBy("bits").agg(F.min(F.coalesce("doc_id", F.lit(LAST_ID))).alias("id"))
    roots = connected_components(close_fingerprints(prints, max_bits))
    groups = prints.join(roots, prints["id"] == roots["node"], "left").select(
        "bits", F.coalesce("root", "id").alias("component_id")
    )
    return marked.join(groups, "bits").select("doc_id", "bits", "component_id")
