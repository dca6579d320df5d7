"""Approximate nearest neighbours with cross-polytope hashing.

A vector is turned by a fast pseudo-random rotation (sign flips and Hadamard
transforms) and named by the signed axis it then points along. Close vectors
often share that axis. Several tables with their own rotations are kept; a
query looks at its best axes in each, and the vectors found are ranked by their
exact distance.

Hashing sees directions only. Vectors are therefore first put on a sphere by the
inverse stereographic projection, which keeps small distances in proportion, so
that vectors of different lengths point apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcraft.runtime import cut_lineage

TABLES = 10
PROBES = 16
ROTATIONS = 3
ALL_AXES = 2**31
# Vectors of one bucket that a task handles at a time; larger buckets are sliced.
BUCKET_ROWS = 20_000


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Turn vectors by the pseudo-random rotation of a table; zeros fill up to a power of two."""
    n, dims = vectors.shape
    width = 1 << max(0, dims - 1).bit_length()
    turned = np.zeros((n, width))
    turned[:, :dims] = vectors
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (ROTATIONS, width))
    for flips in signs:
        turned *= flips
        half = 1
        while half < width:
            pairs = turned.reshape(n, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        turned /= np.sqrt(width)
    return turned


def on_sphere(vectors: np.ndarray, table: int, scale: float) -> np.ndarray:
    """Unit vectors whose directions also tell lengths apart; those of length ``scale`` keep their direction.

    The height that the projection adds is laid along a random direction of the
    table instead of a dimension of its own, which could double the axes.
    """
    vectors = vectors / scale
    squares = (vectors**2).sum(axis=1, keepdims=True)
    dims = vectors.shape[1]
    up = np.random.default_rng([table, dims, 1]).choice([-1.0, 1.0], dims) / np.sqrt(dims)
    # Both parts are divided by 1 + squares in the projection; only the direction matters here.
    lifted = 2 * vectors + (squares - 1) * up
    return lifted / np.maximum(np.linalg.norm(lifted, axis=1, keepdims=True), np.finfo(float).tiny)


def best_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector, best first; axis i is i or, if negative, ~i."""
    turned = rotated(vectors, table)
    both = np.concatenate([turned, -turned], axis=1)
    width = turned.shape[1]
    axes = np.argsort(-both, axis=1, kind="stable")[:, :probes]
    return np.where(axes < width, axes, ~(axes - width))


def _vectors(column: pd.Series | list) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<f8").reshape(len(column), -1)


def _distinct(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """Distinct usable vectors of each batch with the ``keep`` smallest ids that have them."""
    for batch in batches:
        found: dict[bytes, set[int]] = {}
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
            if vec_id is None or not values or None in values:
                continue
            vector = np.array(values, dtype="<f8")
            if np.isfinite(vector).all() and vector.any():
                # Adding 0 makes -0 and 0 the same bytes.
                found.setdefault((vector + 0.0).tobytes(), set()).add(vec_id)
        yield pa.record_batch(
            {
                "vector": pa.array(found.keys(), pa.binary()),
                "ids": pa.array([sorted(ids)[:keep] for ids in found.values()], pa.list_(pa.int64())),
            }
        )


def distinct_vectors(embeddings: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector: ``vector`` (doubles as bytes) and its ``keep`` smallest ``ids``."""
    parts = embeddings.select("vec_id", "embedding").mapInArrow(lambda b: _distinct(b, keep), "vector binary, ids array<long>")
    return parts.groupBy("vector").agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, keep).alias("ids"))


def typical_lengths(points: DataFrame) -> dict[int, float]:
    """A length that 70 % of the vectors don't exceed, by their size in bytes.

    With this scale more neighbours are found than with the median when lengths vary widely.
    """

    @F.pandas_udf("double")
    def length(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: float(np.linalg.norm(np.frombuffer(v, dtype="<f8"))))

    sizes = points.select(F.length("vector").alias("width"), length("vector").alias("length"))
    return {r["width"]: r["typical"] for r in sizes.groupBy("width").agg(F.percentile_approx("length", 0.7).alias("typical")).collect()}


def _hashed(rows: DataFrame, tables: int, probes: int, scales: dict[int, float]) -> DataFrame:
    """Each row with its ``width`` and, per table, its probed ``axes``."""

    @F.pandas_udf("array<array<int>>")
    def axes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for width, places in vectors.groupby(vectors.map(len)).indices.items():
            block = _vectors(vectors.iloc[places])
            found = np.stack([best_axes(on_sphere(block, t, scales.get(width, 1.0)), t, probes) for t in range(tables)], axis=1).astype(np.int32)
            for place, row in zip(places, found, strict=True):
                out[place] = list(row)
        return out

    return rows.select("*", F.length("vector").alias("width"), axes("vector").alias("axes"))


def _dealt(rows: DataFrame) -> DataFrame:
    """Each hashed row once per bucket that it names: ``width``, ``table`` and ``axis``."""
    spread = rows.select("*", F.posexplode("axes").alias("table", "probed")).drop("axes")
    return spread.withColumn("axis", F.explode("probed")).drop("probed")


def _search(points: DataFrame, queries: DataFrame, keep: int, tables: int, probes: int, scales: dict[int, float]) -> DataFrame:
    """Per query the ``keep`` nearest ids found: ``query``, ``nearest`` array of (distance, vec_id).

    Only a bucket of more than BUCKET_ROWS vectors is sliced; a query then searches each of its slices.
    """
    index = _dealt(cut_lineage(_hashed(points, tables, 1, scales)))
    bucket = ["width", "table", "axis"]
    # At most two rows per table and dimension.
    slices = F.broadcast(index.groupBy(*bucket).agg((1 + F.floor(F.count("*") / BUCKET_ROWS)).cast("int").alias("slices")))
    index = index.join(slices, bucket).withColumn("slice", F.pmod(F.xxhash64("vector"), "slices").cast("int")).drop("slices")
    asked = _dealt(_hashed(queries, tables, probes, scales)).join(slices, bucket)
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    key = [*bucket, "slice"]

    def rank(bucket: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, float, int]] = []
        if len(bucket) and len(asked):
            block = _vectors(bucket["vector"])
            for query, vector in zip(asked["query"], _vectors(asked["vector"]), strict=True):
                distance = np.sqrt(((block - vector) ** 2).sum(axis=1))
                near = np.flatnonzero(distance <= np.partition(distance, min(keep, len(distance)) - 1)[min(keep, len(distance)) - 1])
                found = sorted((float(distance[i]), int(v)) for i in near for v in bucket["ids"].iat[i])
                out += [(query, d, v) for d, v in found[:keep]]
        return pd.DataFrame(out, columns=["query", "distance", "vec_id"])

    found = (
        index.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(rank, "query long, distance double, vec_id long")
    )
    nearest = F.slice(F.sort_array(F.collect_set(F.struct("distance", "vec_id"))), 1, keep)
    return found.groupBy("query").agg(nearest.alias("nearest"))


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``embeddings`` has ``vec_id`` and ``embedding`` (an array of numbers);
    ``queries`` is a part of its rows. Other columns are ignored. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in
    double precision; ties go to the smaller id. A query never finds its own id.

    Vectors may differ in length. Those
    that are null, zero or hold a null, infinite or NaN take no part, and
    vectors of different dimensions never meet. Equal vectors are hashed and
    compared once, and a repeated id counts once. A query that finds fewer than ``k`` others looks through every
    axis of one table, which is an exact search.
    """
    keep = k + 1
    points = cut_lineage(distinct_vectors(embeddings, keep))
    scales = typical_lengths(points)
    # Every query row is kept, under the smallest id that asks for its vector.
    asked = queries.select("vec_id", "embedding").mapInArrow(_single, "vec_id long, vector binary")
    asked = cut_lineage(asked.distinct())
    distinct = cut_lineage(asked.groupBy("vector").agg(F.min("vec_id").alias("query")))
    answers = cut_lineage(_search(points, distinct, keep, tables, probes, scales))
    short = distinct.join(answers.where(F.size("nearest") == keep), "query", "left_anti")
    if not short.isEmpty():
        exact = _search(points, short, keep, 1, ALL_AXES, scales)
        answers = answers.where(F.size("nearest") == keep).unionByName(exact)
    others = F.slice(F.filter("nearest", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    rows = asked.join(distinct, "vector").join(answers, "query").select(F.col("vec_id").alias("query_id"), "nearest")
    return rows.select("query_id", F.posexplode(others).alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", F.col("near.distance").alias("score")
    )


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as bytes, one row per id."""
    for batch in _distinct(batches, keep=2**62):
        ids = batch.column("ids")
        yield pa.record_batch({"vec_id": ids.flatten(), "vector": batch.column("vector").take(pc.list_parent_indices(ids))})
