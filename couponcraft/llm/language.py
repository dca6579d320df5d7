"""Language identification with hyperdimensional profiles.

Every letter has a long random vector of +1 and -1. A sequence of three letters
is one vector too: the letters' vectors, shifted by their place, multiplied with
each other. The sum over all sequences of a text is its profile. A language's
prototype is the sum of the profiles of its texts, and a new text gets the
language whose prototype points most nearly in its own direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMS = 512
SEED = 7
# A code point has 21 bits, so three of them fit into a long.
POINT_BITS = 21
# Most letters and letter triples whose vectors a task remembers.
CACHED_LETTERS = 20_000
CACHED_TRIPLES = 32_768
SPACE = 0
UNKNOWN = "und"
# Most languages that may be learned; their prototypes travel to every task.
MAX_LANGUAGES = 1_000


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Every code point that is a letter stands for itself, all else for SPACE."""
    return np.array([c if chr(c).isalpha() else SPACE for c in range(0x110000)], dtype=np.int32)


@lru_cache(maxsize=CACHED_LETTERS)
def letter_vector(point: int) -> np.ndarray:
    """The random vector of a letter, the same in every task."""
    return np.random.default_rng([SEED, point]).choice(np.array([-1, 1], dtype=np.int8), DIMS)


def sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of a text and how often each occurs; empty without a letter."""
    none = np.empty(0, dtype=np.int64)
    if not text:
        return none, none
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = letter_table()[points].astype(np.int64)
    if not letters.any():
        return none, none
    letters = np.concatenate(([SPACE], letters, [SPACE]))
    letters = letters[np.append(True, (letters[1:] != SPACE) | (letters[:-1] != SPACE))]
    codes = (letters[:-2] << 2 * POINT_BITS) | (letters[1:-1] << POINT_BITS) | letters[2:]
    return np.unique(codes, return_counts=True)


class Profiles:
    """Vectors of letter triples, made on first use; when CACHED_TRIPLES are known, they are forgotten."""

    def __init__(self) -> None:
        self.row: dict[int, int] = {}
        self.vectors = np.empty((CACHED_TRIPLES, DIMS), dtype=np.float32)

    def _make(self, codes: np.ndarray) -> None:
        mask = (1 << POINT_BITS) - 1
        vectors = np.ones((len(codes), DIMS), dtype=np.int8)
        for place in (2, 1, 0):
            points, which = np.unique((codes >> place * POINT_BITS) & mask, return_inverse=True)
            vectors *= np.roll(np.stack([letter_vector(int(p)) for p in points]), place, axis=1)[which]
        begin = len(self.row)
        self.vectors[begin : begin + len(codes)] = vectors
        self.row.update(zip(codes.tolist(), range(begin, begin + len(codes)), strict=True))

    def of(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the vectors of distinct triples, each taken ``counts`` times."""
        profile = np.zeros(DIMS, dtype=np.float32)
        for begin in range(0, len(codes), CACHED_TRIPLES):
            part = codes[begin : begin + CACHED_TRIPLES]
            new = np.array([c for c in part.tolist() if c not in self.row], dtype=np.int64)
            if len(self.row) + len(new) > CACHED_TRIPLES:
                self.row, new = {}, part
            if len(new):
                self._make(new)
            rows = [self.row[c] for c in part.tolist()]
            profile += counts[begin : begin + CACHED_TRIPLES].astype(np.float32) @ self.vectors[rows]
        return profile


@lru_cache(maxsize=1)
def profiles() -> Profiles:
    return Profiles()


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed profile of each language over one task; every text counts alike."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            codes, counts = sequences(text)
            if len(codes):
                total = totals.setdefault(lang, np.zeros(DIMS))
                total += profiles().of(codes, counts / counts.sum())
    for lang, profile in totals.items():
        yield pa.record_batch({"lang": [lang] * DIMS, "dim": np.arange(DIMS), "value": profile})


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototypes by language from ``labelled`` (``text``, ``lang``); rows without either are skipped."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    sums = rows.mapInArrow(_bundles, "lang string, dim long, value double").groupBy("lang", "dim").agg(F.sum("value").alias("value"))
    table = sums.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("dim", "value"))), lambda x: x["value"]).alias("profile"))
    found = table.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
    return {r["lang"]: np.array(r["profile"]) / (np.linalg.norm(r["profile"]) or 1.0) for r in found}


def predict_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The language of a text and its cosine, as a struct (``lang``, ``score``).

    A text that is null or has no letter, or any text if nothing was learned,
    gets ``und`` and 0. A negative cosine counts as 0; ties go to the first
    language by name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            codes, counts = sequences(text)
            if not len(codes) or not names:
                out.append((UNKNOWN, 0.0))
                continue
            profile = profiles().of(codes, counts)
            cosines = matrix @ profile / (np.linalg.norm(profile) or 1.0)
            best = int(cosines.argmax())
            out.append((names[best], float(min(1.0, max(0.0, cosines[best])))))
        return pd.DataFrame(out, columns=["lang", "score"])

    return predicted(text)
