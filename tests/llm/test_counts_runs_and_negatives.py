"""Token counts, periodic runs and hard negatives against the library or plain searches.

All texts are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest

from couponcraft.llm import hard_negatives, jobs, periodic_runs, token_counts

ODD_TEXTS = [
    None, "", "  ", "\n\n a\n", "a ", "日本語のテキスト", "ab" * 700, "no_space_" * 400, "</s><s> x", "▁ ▁x", "é́🙂🙂", "\x00\x01",
    "aaaa    bbbb  \t\t c", "<0x0A>", "m².", "(a,b) don't", "_{x}",
]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    draw = random.Random(1)
    parts = ["a", "b", " ", "é", "²", ".", "_", "(", "{", ",", "\n", "▁", "日", "🙂", "th", "e", "s", "'"]
    texts = ODD_TEXTS + ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(500)]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, n_tokens string")
    rows = table.select("text", token_counts.token_count(table["text"], path).alias("count")).collect()
    library = token_counts.merger(path).model
    assert [r["count"] for r in rows] == [len(library.encode(t)) if t else 0 for t in texts]
    assert table.limit(0).select(token_counts.token_count(table["text"], path)).count() == 0


def test_forgotten_words_are_counted_alike(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "one two three two one, four. five " * 3
    whole = token_counts.PairMerger(path).count(text)
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 2)
    assert token_counts.PairMerger(path).count(text) == whole


def test_words_are_whole_texts_if_pieces_cross_spaces():
    assert token_counts.word_pattern(["a▁b"]).findall("▁a▁b\nc") == ["▁a▁b\nc"]


def longest_lyndon_words(codes):
    lengths = []
    for i in range(len(codes)):
        rest = codes[i : codes.index(0, i)]
        lengths.append(next((j for j in range(1, len(rest)) if rest[j:] < rest), len(rest)))
    return lengths


def test_lyndon_lengths():
    draw = random.Random(2)
    for _ in range(300):
        letters, codes = draw.randint(1, 4), [0]
        for _ in range(draw.randint(1, 3)):
            codes += [draw.randint(1, letters) for _ in range(draw.randint(1, 20))] + [0]
        found = periodic_runs.lyndon_lengths(np.array(codes)).tolist()
        assert [f for f, c in zip(found, codes, strict=True) if c] == [n for n, c in zip(longest_lyndon_words(codes), codes, strict=True) if c]


def plain_runs(words, min_length, min_exponent):
    """All maximal stretches of each period, without those that a shorter period explains."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, stretch = end - start + period, words[start : end + period]
            shorter = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > start and length >= max(min_length, min_exponent * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (2, 2), (9, 3), (100, 2)])
def test_runs_equal_a_plain_search(min_length, min_exponent):
    draw = random.Random(min_length)
    for _ in range(200):
        texts = []
        for _ in range(4):
            words = [draw.choice("abcdefgh"[: draw.randint(1, 8)]) for _ in range(draw.randint(0, 30))]
            words[5:5] = [draw.choice("abc") for _ in range(draw.randint(1, 6))] * draw.randint(0, 7)
            texts.append(words)
        assert periodic_runs.find_runs(texts, min_length, min_exponent) == [plain_runs(t, min_length, min_exponent) for t in texts]


def test_periodic_stretches(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 20)
    stuck = "so it goes " * 5 + "on on on on on on"
    rows = [(1, stuck), (1, stuck), (2, None), (3, ""), (4, " \n"), (None, "a b " * 30_000), (5, "a plain text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    found = [tuple(r) for r in jobs.periodic_stretches(docs).collect()]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[0] == (1, 2, 15, 6, 1, 6000, digest("0,15,3\n15,6,1\n"), digest("so it goes on"))
    assert found[1] == found[0]
    nothing = (0, None, None, None, None, digest(""), digest(""))
    assert [f[1:] for f in found[2:5]] == [nothing] * 3
    assert found[5] == (None, 1, 0, 60_000, 2, 30_000_000, digest("0,60000,2\n"), digest("a b"))
    assert found[6][1:7] == nothing[:6] and found[6][7] == digest("a plain text")
    assert jobs.periodic_stretches(docs.limit(0)).count() == 0


def first_rows(vectors, ids, usable, query, k, low=-np.inf, high=np.inf):
    scores = vectors @ query
    fitting = [(-s, i) for s, i, u in zip(scores.tolist(), ids.tolist(), usable.tolist(), strict=True) if u and low <= 100 * s <= high]
    return [(-s, i) for s, i in sorted(fitting)[:k]]


@pytest.mark.parametrize("leaf_rows", [1, 64])
def test_cover_tree_equals_a_plain_search(monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(0)
    for turn in range(150):
        n, dims = int(rng.integers(1, 200)), int(rng.integers(1, 6))
        vectors = np.floor(rng.normal(size=(n, dims)) * 30 * rng.random((n, 1)))
        if turn % 3 == 0:
            vectors[n // 2 :] = vectors[0]
        if turn % 50 == 0:
            vectors[:] = 0
        ids = rng.permutation(n) * 3
        tree = hard_negatives.CoverTree(vectors, ids)
        for query in [*vectors[:3], np.floor(rng.normal(size=dims) * 30)]:
            low, high = sorted(rng.normal(size=2) * 3000 * dims)
            usable, k = rng.random(n) < 0.7, int(rng.integers(1, 12))
            windows = [(low, high), (-np.inf, np.inf), (low / 2, high * 2)]
            assert tree.best(query, usable, k, windows) == [first_rows(vectors, ids, usable, query, k, *w) for w in windows]


@pytest.mark.parametrize("rows_at_once", [5_000, 7])
def test_hard_negatives(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 10 * rows_at_once)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", rows_at_once)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 10, (300, 4)).astype(float)
    vectors[50:150] = vectors[50]
    labels = np.where(np.arange(300) % 3 > 0, 1, rng.integers(0, 4, 300))
    rows = [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, vectors, strict=True))]
    broken = [(900, None, [1.0] * 4), (910, 1, None), (920, 1, []), (930, 1, [1.0, None, 1.0, 1.0]), (940, 1, [float("nan")] * 4), (None, 1, [1.0] * 4), (950, 2, [1.0])]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + rows[:20] + broken], "vec_id long, label int, embedding array<double>, score double")
    mined = hard_negatives.hard_negatives(table, table["vec_id"] % 10 == 0)
    ids, expected = np.arange(300), []
    for anchor in range(0, 300, 10):
        same = (labels == labels[anchor]) & (ids != anchor)
        for score, positive in first_rows(vectors, ids, same, vectors[anchor], 5):
            found = first_rows(vectors, ids, labels != labels[anchor], vectors[anchor], 10, 30 * score, 90 * score)
            expected += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(found, 1)]
    assert sorted(map(tuple, mined.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(table.limit(0), table["vec_id"] % 10 == 0).count() == 0
