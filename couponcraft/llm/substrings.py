"""Removal of passages that repeat a passage of an earlier document.

A passage is a window of consecutive words. Windows are compared by 64-bit
hashes, and dealt out so that equal ones meet in one task: by their anchor, the
short word sequence inside the window with the least hash. Equal windows have
equal anchors, and the windows around one anchor travel together as one row.
Where an anchor is so frequent that its windows would not fit into memory, it is
lengthened to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcraft.llm.text import LAST_ID
from couponcraft.runtime import cut_lineage

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
# Most rows under one short prefix, and most prefixes that may be lengthened.
SUBTREE_ROWS = 100_000
LONG_PREFIXES = 100_000

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2 ** 64, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))

            def series(base: int) -> np.ndarray:
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)

            self.up, self.down = series(BASE), series(pow(BASE, -1, 1 << 64))
        return self.up[:n], self.down[:n]


POWERS = _Powers()


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words, given the words' hashes."""
    n = len(words)
    if n < length:
        return np.empty(0, dtype=np.uint64)
    up, down = POWERS.upto(n)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * up, dtype=np.uint64)))
    hashes = (sums[length:] - sums[:-length]) * down[: n - length + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    return hashes ^ (hashes >> np.uint64(29))


def anchored_windows(text: bytes | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a text: their hashes, where the runs with one anchor start, and the anchors."""
    words = (text or b"").split()
    if len(words) < window:
        return (np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    windows = sequence_hashes(hashed, window)
    short = min(ANCHOR_WORDS, window)
    grams = sequence_hashes(hashed, short)
    spread = np.lib.stride_tricks.sliding_window_view(grams, window - short + 1)
    anchor = np.arange(len(windows)) + spread.argmin(axis=1)
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return windows, starts, grams[anchor[starts]]


def _prefixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchored_windows(t, window)[2] for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.record_batch({"prefix": np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64)})


def _suffixes(
    batches: Iterator[pa.RecordBatch], window: int, frequent: np.ndarray, lengthened: bool
) -> Iterator[pa.RecordBatch]:
    """Rows (prefix, doc, first, windows).

    By default runs of windows under their anchor, but for frequent anchors.
    With ``lengthened`` only the windows of frequent anchors, one by one, under
    their own hash.
    """
    for batch in batches:
        prefix, doc, first, blobs = [], [], [], []
        rows = zip(
            batch.column("doc").to_pylist(),
            batch.column("content").to_pylist(),
            batch.column("text").cast(pa.binary()).to_pylist(),
            strict=True,
        )
        for owner, content, text in rows:
            windows, starts, anchors = anchored_windows(text, window)
            ends = np.append(starts[1:], len(windows)).astype(np.int64)
            if len(frequent) or lengthened:
                chosen = np.isin(anchors, frequent) == lengthened
                starts, ends, anchors = starts[chosen], ends[chosen], anchors[chosen]
            if not len(starts):
                continue
            if lengthened:
                starts = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends, strict=True)])
                anchors = windows[starts]
                blobs += [None] * len(starts)
            else:
                data = windows.astype("<u8").tobytes()
                blobs += [data[8 * a : 8 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            prefix.append(anchors)
            doc.append(np.full(len(starts), owner))
            first.append(starts + (content << 32))
        if prefix:
            yield pa.record_batch(
                {
                    "prefix": np.concatenate(prefix).view(np.int64),
                    "doc": np.concatenate(doc),
                    "first": np.concatenate(first),
                    "windows": pa.array(blobs, pa.binary()),
                }
            )


def _repeats_in(table: pa.Table) -> pa.RecordBatch:
    """Runs of windows that an earlier document has too, from whole subtrees sorted by prefix and doc."""
    prefix, doc = table["prefix"].to_numpy(), table["doc"].to_numpy()
    starts = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
    sizes = np.diff(np.append(starts, len(prefix)))
    shared = np.repeat(doc[starts] != doc[starts + sizes - 1], sizes)
    table, doc = table.filter(pa.array(shared)), doc[shared]
    blobs = table["windows"].to_pylist()
    windows = np.frombuffer(b"".join(blobs), dtype="<u8")
    lengths = np.fromiter(map(len, blobs), dtype=np.int64, count=len(blobs)) // 8
    row = np.repeat(np.arange(len(blobs)), lengths)
    at = np.arange(len(windows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # Equal windows have one prefix, under which the documents are in order.
    order = np.argsort(windows, kind="stable")
    node = np.append(True, windows[order][1:] != windows[order][:-1])[: len(order)]
    owners = doc[row[order]]
    earliest = owners[np.maximum.accumulate(np.where(node, np.arange(len(order)), 0))]
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order] = owners > earliest
    hit = np.flatnonzero(repeated)
    begins = np.append(True, (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]]))[: len(hit)]
    ends = np.append(begins[1:], True)[: len(hit)]
    a, b = hit[begins], hit[ends]
    first = table["first"].to_numpy()[row[a]]
    start = (first & 0xFFFFFFFF) + at[a]
    return pa.record_batch({"doc": doc[row[a]], "content": first >> 32, "span": (start << 32) | (start + b - a)})


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.table(batch) if rest is None else pa.concat_tables([rest, pa.table(batch)])
        if not table.num_rows:
            continue
        prefix = table["prefix"].to_numpy()
        breaks = np.flatnonzero(prefix[1:] != prefix[:-1])
        cut = int(breaks[-1]) + 1 if len(breaks) else 0
        rest = table.slice(cut)
        if cut:
            yield _repeats_in(table.slice(0, cut))
    if rest is not None and rest.num_rows:
        yield _repeats_in(rest)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Windows that also start in a document with a smaller id, as runs.

    ``docs`` has ``doc`` (long), ``content`` (an int that tells texts of one id
    apart) and ``text``. Returns ``doc``, ``content`` and ``span``: the first and
    the last window start of a run, as the upper and lower half of a long.
    """
    prefixes = docs.select("text").mapInArrow(lambda batches: _prefixes(batches, window), "prefix long")
    counts = cut_lineage(prefixes.groupBy("prefix").count().where(F.col("count") > SUBTREE_ROWS))
    # The most frequent prefixes; a corpus has at most rows / SUBTREE_ROWS of them.
    top = counts.orderBy(F.desc("count"), "prefix").limit(LONG_PREFIXES).collect()
    frequent = np.array([r["prefix"] for r in top], dtype=np.int64).view(np.uint64)
    columns = "prefix long, doc long, first long, windows binary"
    suffixes = docs.mapInArrow(lambda batches: _suffixes(batches, window, frequent, False), columns)
    dealt = suffixes.repartition("prefix").sortWithinPartitions("prefix", "doc")
    spans = dealt.mapInArrow(_repeats, "doc long, content long, span long")
    if not len(frequent):
        return spans
    # Under a prefix as long as a window stands a single node. Its first document
    # is an aggregate, and the join may split a node that very many share.
    single = docs.mapInArrow(lambda batches: _suffixes(batches, window, frequent, True), columns).drop("windows")
    nodes = single.groupBy("prefix").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest"))
    later = single.join(nodes.where("earliest < latest"), "prefix").where("doc > earliest")
    start = F.col("first").bitwiseAND(F.lit(0xFFFFFFFF))
    return spans.unionByName(
        later.select("doc", F.shiftright("first", 32).alias("content"), F.shiftleft(start, 32).bitwiseOR(start).alias("span"))
    )


def without_spans(text: str | None, spans: np.ndarray | None, window: int) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left, joined by spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    total = len(words)
    if spans is not None and len(spans):
        spans = np.asarray(spans, dtype=np.int64)
        edges = np.zeros(total + 1, dtype=np.int64)
        np.add.at(edges, spans >> 32, 1)
        np.add.at(edges, (spans & 0xFFFFFFFF) + window, -1)
        words = list(compress(words, np.cumsum(edges[:-1]) == 0))
    return total, total - len(words), b" ".join(words).decode("utf-8", "surrogatepass")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window that an earlier document has too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    words left, joined by single spaces. Windows are judged on the input, so
    the first copy of a passage always stays.

    A null text has no words. Repeated rows, and different texts with one id,
    are not earlier than each other. Rows without an id come last.
    """
    owner = F.coalesce("doc_id", F.lit(LAST_ID))
    # 31 bits tell different texts of one id apart.
    content = F.xxhash64("text").bitwiseAND(F.lit(0x7FFFFFFF))
    keyed = docs.select(owner.alias("doc"), content.alias("content"), "text")
    spans = repeated_windows(keyed, window).groupBy("doc", "content").agg(F.collect_list("span").alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [without_spans(t, s, window) for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    rows = docs.select("doc_id", "text", owner.alias("doc"), content.alias("content"))
    return rows.join(spans, ["doc", "content"], "left").select("doc_id", cleaned("text", "spans").alias("kept")).select("doc_id", "kept.*")
