"""Packing token sequences with a controlled source mixture.

Every document has a place on a common line: the tokens of its source before it,
divided by the share that the source is to have. Documents wait in one queue per
source, and windows of the training context are filled by deficit round-robin:
the source whose next token lies furthest back on the line has the largest
deficit and is served next, so each window has several sources and the mixture
stays on target from window to window.

The corpus is cut into shards by ranges of the line, and these are packed side by
side. Places count from the start of the corpus, so what a source is ahead or
behind at a cut, about a document, carries over to the next shard.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from couponcraft.llm.text import LAST_ID
from couponcraft.runtime import bounded_broadcast, cut_lineage

END_ID = 1
SEQUENCE_TOKENS = 2048
# Most tokens that a source places at a time.
QUANTUM = 512
SHARD_TOKENS = 2_000_000
CACHED_WORDS = 300_000
# A space inside a longer run of white space is split by what follows the run.
# The pattern begins with the space itself, which is found fastest.
SPACE_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")
# Latin letters up to U+024F, and all that stands between them.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
GROUPS = re.compile(f"[{LETTERS}]+|[^{LETTERS}]+")
# Quotes may join letters ('s, 'll), white space runs depend on what follows
# them, and other scripts are left to the tokenizer.
JOINED = re.compile(r"'|\A\s|\s\s|[^\x00-\u024f]")


class ByteForms(dict):
    """How a byte-level tokenizer writes each character, asked for once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.ask = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self.ask(chr(code))[0][0]
        return self[code]


class KnownWords(dict):
    """The ids of each word after a space, encoded when first asked for.

    Beyond ``CACHED_WORDS`` words the ones not used since the last time are forgotten.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids

    def forget(self) -> None:
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Token ids of texts, equal to those of the whole text, with a cache of words.

    A byte-level tokenizer never joins what stands before a single space with
    what follows it, nor letters with other characters. The parts can be encoded
    and remembered one by one. Where this doesn't hold, more is encoded at once.
    """

    def __init__(self, path: str) -> None:
        # Spark runs a task per core already; the tokenizer's own threads only cost time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forms = ByteForms(self.tokenizer)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = KnownWords(self._word)
        self.marks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, text: str) -> bytes:
        """Ids of letters with at most a space before them."""
        # Other characters than the space stand for themselves if they take one byte.
        form = text.replace(" ", self.forms[32]) if text.isascii() else text.translate(self.forms)
        return array("I", [t.id for t in self.model.tokenize(form)]).tobytes()

    def _marks(self, text: str) -> bytes:
        """Ids of a group without letters."""
        if text not in self.marks:
            if len(self.marks) > CACHED_WORDS:
                self.marks = {}
            self.marks[text] = self.encode(text)
        return self.marks[text]

    def _word(self, word: str) -> bytes:
        """Ids of a space and the word after it."""
        plain = word.isalpha()
        # Letters alone are joined by nothing, unless they are of another script.
        if not (plain and word.isascii()) and (not word or JOINED.search(word)):
            return self.encode(" " + word)
        if plain:
            return self._letters(" " + word)
        first, *rest = GROUPS.findall(word)
        if first.isalpha():
            known = self.words[first]
        else:
            known = self._marks(" " + first)
        return known + b"".join([self._letters(g) if g.isalpha() else self._marks(g) for g in rest])

    def __call__(self, text: str) -> bytes:
        """Ids as unsigned 32-bit integers in the machine's byte order."""
        if SPACE_RUN.search(text) or any(token in text for token in self.added):
            return self.encode(text)
        first, *rest = text.split(" ")
        self.words.forget()
        return self.encode(first) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with the words it knows for the next task of the same Python process."""
    return WordEncoder(path)


@dataclass
class Waiting:
    """A document in its queue, with its place on the line and the tokens placed so far."""

    doc_id: int | None
    ids: bytes
    place: float
    placed: int = 0


class Packer:
    """Deficit round-robin over source queues, one shard at a time."""

    def __init__(self, shard: int, length: int) -> None:
        self.sequence = shard << 32
        self.length = length
        self.queues: dict[str, deque[Waiting]] = defaultdict(deque)
        self.share: dict[str, float] = {}
        self.waiting = 0
        self.pieces: list[tuple] = []

    def add(self, source: str, document: Waiting) -> None:
        self.queues[source].append(document)
        self.waiting += len(document.ids) // 4

    def _next_place(self, source: str) -> float:
        """Where the next token of a source lies on the line."""
        head = self.queues[source][0]
        return head.place + head.placed / self.share[source]

    def fill(self, size: int) -> None:
        """Fill one sequence with ``size`` waiting tokens."""
        active = [s for s, q in self.queues.items() if q]
        # Numbers keep sources from being compared.
        ranked = [(self._next_place(s), i) for i, s in enumerate(active)]
        heapq.heapify(ranked)
        offset = 0
        while offset < size:
            _, i = ranked[0]
            queue = self.queues[active[i]]
            head = queue[0]
            total = len(head.ids) // 4
            take = min(size - offset, QUANTUM, total - head.placed)
            crc = zlib.crc32(head.ids[4 * head.placed : 4 * (head.placed + take)])
            self.pieces.append((head.doc_id, head.placed, take, crc, total, self.sequence, offset))
            head.placed += take
            offset += take
            if head.placed == total:
                queue.popleft()
            if queue:
                heapq.heapreplace(ranked, (self._next_place(active[i]), i))
            else:
                heapq.heappop(ranked)
        self.waiting -= size
        self.sequence += 1

    def fill_whole(self, keep: int) -> None:
        """Fill full sequences while more than ``keep`` tokens wait."""
        while self.waiting >= max(self.length, keep):
            self.fill(self.length)

    def finish(self) -> None:
        """Place all that waits; the rest goes to sequences of a power of two tokens."""
        self.fill_whole(0)
        while self.waiting:
            self.fill(1 << (self.waiting.bit_length() - 1))


PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
PIECE_TYPES = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Token ids in place of texts, each closed by the end id; small ids take two bytes each instead of four."""
    encode = word_encoder(tokenizer)
    end = np.array([END_ID], dtype="<u4").tobytes()
    for batch in batches:
        ids = [np.frombuffer(encode(text) + end, dtype="<u4") for text in batch.column("text").to_pylist()]
        stored = [(i.astype("<u2") if i.max() < 1 << 16 else i).tobytes() for i in ids]
        kept = {c: batch.column(c) for c in ("source", "doc_id", "hash")}
        yield pa.record_batch(kept | {"tokens": pa.array(map(len, ids), pa.int64()), "ids": pa.array(stored, pa.binary())})


def _packed(batches: Iterator[pa.RecordBatch], length: int, buffered: int) -> Iterator[pa.RecordBatch]:
    packer, shard = None, None
    # Per source, the part of the corpus that is read and the tokens of the source so far.
    reached: dict[str, tuple[int, int]] = {}

    def pieces() -> pa.RecordBatch:
        columns = list(zip(*packer.pieces, strict=True)) or [[] for _ in PIECE_TYPES]
        packer.pieces = []
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=PIECE_TYPES)

    for batch in batches:
        columns = ("shard", "source", "part", "before", "begin", "share", "doc_id", "tokens", "ids")
        for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
            if row[0] != shard:
                if packer:
                    packer.finish()
                    yield pieces()
                shard = row[0]
                packer, reached = Packer(shard, length), {}
            _, source, part, before, begin, share, doc_id, tokens, ids = row
            if len(ids) < 4 * tokens:
                ids = np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes()
            known, passed = reached.get(source, (None, 0))
            passed = passed if known == part else before
            reached[source] = part, passed + tokens
            packer.share[source] = share
            packer.add(source, Waiting(doc_id, ids, begin + passed / share))
            packer.fill_whole(buffered)
        if packer:
            yield pieces()
    if packer:
        packer.finish()
        yield pieces()


def _source_key(source: Column | str) -> Column:
    """A text that is never null and differs for every source and for none."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _line(sizes: DataFrame, targets: DataFrame | None, total: int) -> tuple[DataFrame, Column]:
    """Per source its ``share`` and where it ``begin``s on the line, and the tokens of all sources before a ``place``.

    Sources with a target begin at 0. The others begin where the last of these
    ends, and keep their share of the corpus.
    """
    own = F.col("own") / F.lit(float(max(total, 1)))
    places, passed = [0.0], [0.0]
    if targets is None:
        sources = sizes.select("source", "own", F.lit(None).cast("double").alias("goal"))
    else:
        goals = targets.where("share > 0").select(_source_key("source").alias("source"), F.col("share").cast("double").alias("goal"))
        sources = cut_lineage(sizes.join(goals, "source", "left").select("source", "own", "goal"))
        listed = sorted((r["own"] / r["goal"], r["own"], r["goal"]) for r in sources.where("goal is not null").collect())
        ended, rate = 0.0, sum(goal for _, _, goal in listed)
        for end, tokens, goal in listed:
            # Up to its end a source adds its share of the line, after it no more.
            places.append(end)
            passed.append(ended + end * rate)
            ended, rate = ended + tokens, rate - goal
    last = places[-1]
    places.append(last + max(total, 1))
    passed.append(float(total))

    @F.pandas_udf("double")
    def tokens_before(place: pd.Series) -> pd.Series:
        return pd.Series(np.interp(place, places, passed))

    begin = F.when(F.col("goal").isNull(), F.lit(last)).otherwise(F.lit(0.0))
    return sources.select("source", F.coalesce("goal", own).alias("share"), begin.alias("begin")), tokens_before(F.col("place"))


def _shards(sizes: DataFrame, targets: DataFrame | None, total: int) -> DataFrame:
    """Where the shards cut each part of each source: ``source``, ``part``, ``share``, ``begin`` and ``cuts``.

    ``sizes`` has ``source``, ``part``, ``hash`` and ``tokens``; the documents of
    a source stand in line by part, then hash. ``cuts`` lists by first ``hash``
    the ``shard`` and the tokens of the source ``before`` it.
    """
    parts = cut_lineage(sizes.groupBy("source", "part").agg(F.sum("tokens").alias("own")))
    sources, tokens_before = _line(parts.groupBy("source").agg(F.sum("own").alias("own")), targets, total)
    sooner = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("source", "part", F.coalesce(F.sum("own").over(sooner), F.lit(0)).alias("base")).join(sources, "source")
    sooner = Window.partitionBy("source", "part").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("base") + F.coalesce("within", F.lit(0))
    placed = (
        sizes.withColumn("within", F.sum("tokens").over(sooner))
        .join(bases, ["source", "part"])
        .withColumn("before", before)
        .withColumn("place", F.col("begin") + F.col("before") / F.col("share"))
        .withColumn("shard", F.floor(tokens_before / SHARD_TOKENS))
    )
    key = ["source", "part", "share", "begin"]
    first = placed.groupBy(*key, "shard").agg(F.min(F.struct("hash", "before")).alias("first"))
    cut = F.struct("first.hash", "shard", "first.before")
    return first.groupBy(*key).agg(F.sort_array(F.collect_list(cut)).alias("cuts"))


def pack(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, targets: DataFrame | None = None, buffered: int = 2048
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens (a power of two).

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level tokenizer file, readable by every
    task. ``targets`` (``source``, ``share``) sets the mixture; by default
    sources keep their share of the corpus. Sources without a target come after
    those that have one. ``buffered`` sequences wait before a window is filled,
    for sources to choose from; by default these are more than a shard has.

    Returns one row per piece: ``doc_id``, ``start`` (token ids of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in its sequence. Every id of every document, with the end id that
    closes it, is in exactly one piece, and no sequence needs padding: the last
    ones of a shard are shorter, by powers of two.

    A null text is an empty document. Rows without a source form one of their
    own. Repeated rows are packed each.
    """
    text = F.coalesce("text", F.lit(""))
    # The text spreads rows without an id.
    place = F.xxhash64(F.coalesce("doc_id", F.lit(LAST_ID)), text)
    texts = docs.select(_source_key("source").alias("source"), F.col("doc_id").cast("long"), place.alias("hash"), text.alias("text"))
    stored = "source string, doc_id long, hash long, tokens long, ids binary"
    encoded = cut_lineage(texts.mapInArrow(lambda batches: _encoded(batches, tokenizer), stored))
    sizes = cut_lineage(encoded.groupBy("source", "hash").agg(F.sum("tokens").alias("tokens")))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    part = F.pmod("hash", F.lit(1 + total // SHARD_TOKENS)).alias("part")
    shards = bounded_broadcast(cut_lineage(_shards(sizes.select("*", part), targets, total)))
    cut = F.element_at(F.filter("cuts", lambda c: c["hash"] <= F.col("hash")), -1)
    rows = encoded.select("*", part).join(shards, ["source", "part"]).withColumn("cut", cut)
    dealt = (
        rows.select("cut.shard", "source", "part", "cut.before", "begin", "share", "doc_id", "tokens", "ids", "hash")
        .repartition("shard")
        .sortWithinPartitions("shard", "part", "hash", "doc_id")
    )
    return dealt.mapInArrow(lambda batches: _packed(batches, length, buffered * length), PIECES)
