"""Stretches of words that repeat with a short period, as stuck generators write them.

A run's words start, at some place, with a Lyndon word of one period: one that is
smaller than all its own rotations. The longest Lyndon word at every place comes
from the first phase of a grouping suffix sorter, once under an order of the words
and once under its reverse; one of the two finds the root of every run. Roots are
then extended to both sides by common extensions to give whole runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts are searched together up to so many words; a longer text is searched alone.
WORDS_AT_ONCE = 200_000
RESULT = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    ``codes`` are order numbers of words; 0 separates texts, comes first, and is
    smaller than all others. The length at a 0 has no meaning.

    Groups hold the places whose known beginnings are equal, from the smallest
    to the largest. The largest group is finished first: nothing greater can
    follow its beginnings. Each of its places then lengthens the nearest unfinished
    place before it, which moves to a new group right above its old one; more
    repeats of the finished beginning put it higher.
    """
    places = np.argsort(codes, kind="stable")
    cuts = np.flatnonzero(np.diff(codes[places])) + 1
    members = [part.tolist() for part in np.split(places, cuts)]
    group = np.empty(len(codes), dtype=np.int64)
    group[places] = np.repeat(np.arange(len(members)), [len(m) for m in members])
    group = group.tolist()
    length = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before, after = list(range(-1, len(codes))), list(range(1, len(codes) + 2))
    result = [1] * len(codes)
    current = len(members) - 1
    while current > 0:
        size, owners = length[current], []
        for i in members[current]:
            if group[i] == current:
                result[i] = size
                owner, following = before[i], after[i]
                after[owner], before[following] = following, owner
                owners.append(owner)
        members[current] = []
        moved: dict[tuple[int, int], list[int]] = {}
        for owner, same in groupby(owners):
            if group[owner]:
                moved.setdefault((len(list(same)), group[owner]), []).append(owner)
        for repeats, old in sorted(moved, reverse=True):
            new = len(members)
            for owner in moved[repeats, old]:
                group[owner] = new
            members.append(moved[repeats, old])
            length.append(length[old] + repeats * size)
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
        current = below[current]
    return np.array(result)


class Extensions:
    """Common extensions of two places, from names of all blocks of 1, 2, 4, ... words.

    The first and last word must occur once only.
    """

    def __init__(self, codes: np.ndarray, longest: int) -> None:
        self.names = [codes.astype(np.int32)]
        while (reach := 1 << len(self.names) - 1) < longest:
            names = self.names[-1].astype(np.int64)
            ahead = np.full(len(codes), len(codes))
            ahead[:-reach] = names[reach:]
            joined, named = np.unique(names * (len(codes) + 1) + ahead, return_inverse=True)
            if len(joined) == len(codes):
                break
            self.names.append(named.astype(np.int32))

    def _extend(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        length = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.names))):
            names, reach = self.names[level], 1 << level
            shift = length if step > 0 else -length - reach
            left, right = a + shift, b + shift
            inside = (left >= 0) & (right < len(names))
            length += reach * (inside & (names[left] == names[np.minimum(right, len(names) - 1)]))
        return length

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from the places ``a`` and ``b`` > ``a`` on."""
        return self._extend(a, b, 1)

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal directly before the places ``a`` and ``b`` > ``a``."""
        return self._extend(a, b, -1)


def _repeated_stretches(codes: np.ndarray, text: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Marks the words that may lie in a run, as a run's short word sequences all come twice in its text.

    Sequences are compared by hash; equal hashes of different ones only keep more words.
    """
    fits = [g for g in (4, 3, 2) if min_exponent > 2 and all(max(min_length, min_exponent * q) >= 2 * q + g - 1 for q in (1, 2, 3))]
    size = fits[0] if fits else 1
    marked = np.zeros(len(codes), dtype=bool)
    if len(codes) < size:
        return marked
    starts = len(codes) - size + 1
    odd = np.random.default_rng(0).integers(0, 2**63, size + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sums = text[:starts].astype(np.uint64) * odd[size]
    for k in range(size):
        mixed = codes[k : k + starts].astype(np.uint64) * odd[k]
        sums += mixed ^ (mixed >> np.uint64(29))
    ordered = np.sort(sums)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        found = twice[np.minimum(np.searchsorted(twice, sums), len(twice) - 1)] == sums
        for k in range(size):
            marked[k : k + starts] |= found
    return marked


def find_runs(texts: list[list[str]], min_length: int, min_exponent: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), in this order."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), dtype=np.int64)
    sizes = np.array([len(words) for words in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    kept = np.flatnonzero(_repeated_stretches(codes, text, min_length, min_exponent))
    if not len(kept):
        return runs
    # Words that follow each other in a text stay together; a separator stands around each stretch.
    breaks = np.flatnonzero((np.diff(kept) > 1) | (np.diff(text[kept]) > 0)) + 1
    stretches = [s for s in np.split(kept, breaks) if len(s) >= min_length]
    if not stretches:
        return runs
    places = np.concatenate([[-1], *(np.append(s, -1) for s in stretches)])
    separator = places < 0
    words = np.unique(codes[places], return_inverse=True)[1] + 1
    longest = max(len(s) for s in stretches)
    # For extensions, every separator is a word of its own.
    extensions = Extensions(np.where(separator, words.max() + np.cumsum(separator), words), longest)
    found = []
    for order in (words, words.max() + 1 - words):
        period = lyndon_lengths(np.where(separator, 0, order))
        root = np.flatnonzero(~separator & (np.arange(len(places)) + period < len(places)))
        period = period[root]
        back, ahead = extensions.backward(root, root + period), extensions.forward(root, root + period)
        length = back + period + ahead
        long_enough = (length >= min_length) & (length >= min_exponent * period)
        found.append(np.stack([root - back, length, period], axis=1)[long_enough])
    first = np.cumsum(sizes) - sizes
    # The same run is found from each of its roots. Order by start, then period.
    for start, period, length in np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0).tolist():
        place = places[start]
        runs[text[place]].append((int(place - first[text[place]]), length, period))
    return runs


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that a run has after its first period."""
    if not runs:
        return " ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def _together(texts: pa.Array) -> Iterator[list[list[str]]]:
    """The words of each text, in lists of texts that are searched at once."""
    held: list[list[str]] = []
    total = 0
    for text in texts:
        words = WORD.findall(text.as_py() or "")
        if held and total + len(words) > WORDS_AT_ONCE:
            yield held
            held, total = [], 0
        held.append(words)
        total += len(words)
    yield held


def periodic_runs(text: Column, min_length: int = 6, min_exponent: int = 4) -> Column:
    """The runs of a text and the text without their repeats, as a struct.

    A run is a stretch of at least ``min_length`` words whose words ``period``
    apart are equal, for the smallest such period, that spans at least
    ``min_exponent`` (2 or more) periods and can't be made longer. Runs may overlap. The struct
    has ``n_words``; ``runs`` with ``start`` (word number from 0), ``length`` and
    ``period``, ordered by start, then period; and ``collapsed``, the words joined
    by one space, of each run only the first period.

    A null, empty or blank text has no word, no run and an empty ``collapsed``.
    Each row is judged on its own, so repeated rows and other columns play no part.
    """

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        counts, offsets, flat, collapsed = [], [0], [], []
        for together in _together(texts):
            for words, runs in zip(together, find_runs(together, min_length, min_exponent), strict=True):
                counts.append(len(words))
                flat += runs
                offsets.append(len(flat))
                collapsed.append(collapse(words, runs))
        columns = np.array(flat, dtype=np.int64).reshape(-1, 3)
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns.T], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists, pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"])

    return found(text)
