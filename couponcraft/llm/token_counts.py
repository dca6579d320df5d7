"""Token counts by byte-pair merging, without producing the tokens.

The symbols of a text form a linked list, and a heap holds its adjacent pairs by
the rank of the piece that they would make. The lowest rank is merged first, the
leftmost pair on a tie. A text has as many tokens as it had symbols, less one for
each merge, so no identifier is ever looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# A worker remembers the counts of so many different short words before it starts anew.
REMEMBERED_WORDS = 1_000_000
SHORT_WORD = 48
# A heap entry holds the rank of a pair above these bits and the place of its left symbol in them.
PLACE_BITS = 40
PLACES = (1 << PLACE_BITS) - 1
SYMBOL_BITS = 24
GONE = (1 << SYMBOL_BITS) - 1


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts a text where no piece can reach across, so that its words can be merged one by one.

    Such places are the start of a word, a line break, and the end of a run of
    letters before a sign, each only as far as the pieces allow it.
    """
    longer = [p for p in pieces if len(p) > 1]
    if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in longer):
        return re.compile("(?s).+")
    joined = {a for p in longer for a, b in pairwise(p) if re.match(r"\w\W", a + b)}
    letter = f"[^\\W{re.escape(''.join(sorted(joined)))}]"
    sign = rf"[^{SPACE}\n]+?(?:(?<={letter})(?=\W)|(?=[{SPACE}\n]|\Z))"
    return re.compile(rf"{SPACE}*(?:{letter}++(?!\w)|{sign})|{SPACE}+|\n")


class Remembered(dict):
    """The results of a function of a word; those of short words are kept."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self.function = function

    def __missing__(self, word: str) -> int:
        result = self.function(word)
        if len(word) <= SHORT_WORD:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = result
        return result


class PairMerger:
    """Counts the tokens of texts by one model.

    The model must be a byte-pair one with byte fallback and without pieces
    that users have defined. Its own normaliser prepares the texts.
    """

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        score = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        order = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        # Symbols are numbered from 1, so that pairs are numbers too; 0 is a character without a piece.
        self.symbol = {piece: i for i, piece in enumerate(score, 1)}
        self.rank, self.joined = {}, {}
        for piece, s in score.items():
            for cut in range(1, len(piece)):
                if piece[:cut] in score and piece[cut:] in score:
                    pair = self.symbol[piece[:cut]] << SYMBOL_BITS | self.symbol[piece[cut:]]
                    self.rank[pair] = order[s] << PLACE_BITS
                    self.joined[pair] = self.symbol[piece]
        self.word = word_pattern(score)
        self.merged = Remembered(self.merge)
        # What stands between two single spaces is remembered as a whole too, which spares most searches.
        self.spaced = None
        if not any(SPACE in p.lstrip(SPACE) for p in score):
            self.spaced = Remembered(lambda part: sum(map(self.merged.__getitem__, self.word.findall(SPACE + part))))

    def merge(self, word: str) -> int:
        """The number of tokens of one word, from its symbols and merges."""
        rank, number, end = self.rank.get, self.symbol.get, len(word)
        symbols = [number(c, 0) for c in word]
        # A character without a piece is written as its bytes.
        count = end if all(symbols) else sum(1 if s else len(c.encode()) for s, c in zip(symbols, word, strict=True))
        pairs = []
        for i in range(end - 1):
            if (r := rank(symbols[i] << SYMBOL_BITS | symbols[i + 1])) is not None:
                pairs.append(r + i)
        heapify(pairs)
        left, right = list(range(-1, end)), list(range(1, end + 1))
        # Places that were merged into another, and the place behind the end, hold a symbol that no pair has.
        symbols.append(GONE)
        while pairs:
            entry = heappop(pairs)
            i = entry & PLACES
            j = right[i] if symbols[i] != GONE else end
            pair = symbols[i] << SYMBOL_BITS | symbols[j]
            # An entry is stale once either of its symbols has become part of another.
            if rank(pair) != entry - i:
                continue
            count -= 1
            symbols[i], symbols[j] = new, _ = self.joined[pair], GONE
            after = right[i] = right[j]
            left[after] = i
            if (r := rank(new << SYMBOL_BITS | symbols[after])) is not None:
                heappush(pairs, r + i)
            before = left[i]
            if before >= 0 and (r := rank(symbols[before] << SYMBOL_BITS | new)) is not None:
                heappush(pairs, r + before)
        return count

    def count(self, text: str | None) -> int:
        ready = self.model.normalize(text) if text else ""
        if self.spaced is None or SPACE * 2 in ready or not ready.startswith(SPACE):
            return sum(map(self.merged.__getitem__, self.word.findall(ready)))
        return sum(map(self.spaced.__getitem__, ready[1:].split(SPACE)))


@lru_cache(maxsize=1)
def merger(model_file: str) -> PairMerger:
    """The merger of a model file, kept for all batches that a worker handles."""
    return PairMerger(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens of a text, as a long; 0 for a null or empty text.

    No begin, end or padding token is counted, and the names of special tokens
    inside a text are ordinary text. ``model_file`` is a sentencepiece model that every executor can
    read at this path. Each row is counted on its own, so repeated rows, other columns
    and empty tables need no care.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count = merger(model_file).count
        return pa.array([count(t.as_py()) for t in texts], pa.int64())

    return counted(text)
