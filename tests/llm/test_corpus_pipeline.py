"""Stages of the corpus pipeline on documents that share an id or have none. All texts are made up."""

import collections

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 10_000, 40)) for _ in range(60)]
    ids = [None if i % 3 == 0 else 7 if i % 3 == 1 else 100 + i for i in range(60)]
    return [(i, t, "en", "ab"[n % 2], len(t)) for n, (i, t) in enumerate(zip(ids, texts, strict=True))]


def test_near_duplicates_keep_different_texts(spark, rows):
    copies = [(None, *rows[2][1:]), (1, *rows[0][1:]), rows[1]]
    docs = spark.createDataFrame(rows + copies, COLUMNS)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [copies[1], *rows[1:]]))


def test_mixing_repeats_each_text_by_its_own_copies(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = collections.Counter(tuple(r) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert set(mixed) <= set(rows) and max(mixed.values()) <= 2
    assert mixed.total() == 90
