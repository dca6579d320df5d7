"""Hard negatives by exact inner-product search in cover trees.

Negatives that score nearly as high as a positive teach a retrieval model most, but
those that score as high are often unlabelled positives. So each anchor gets, per
positive, the best rows of other labels inside a window below the positive's score.

Candidates get one more component that gives all of them the same length; for these, a larger
inner product with a query is the same as a smaller distance. A cover tree holds
them by centres whose radius shrinks from level to level. The radius bounds the
inner products below a centre, so branches outside a window are skipped, the rest
is visited from the best bound on, and rows are compared by their exact score.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from couponcraft.runtime import cut_lineage

# Rows of one tree, and anchors that search it in one task.
TREE_ROWS = 2_000
ANCHOR_ROWS = 5_000
# A branch with fewer rows is compared row by row.
LEAF_ROWS = 64
# Bounds are widened by this share of the largest possible score, against rounding.
SLACK = 1e-7


class Node:
    """A centre, the rows that it covers, and the distance to the farthest of them.

    ``centres`` holds the centres of the next level, its own first, and the rows
    of branches too small to bound. ``children`` are the larger branches and
    ``inner`` the places of their centres.
    """

    def __init__(self, centre: int, rows: np.ndarray, between: np.ndarray) -> None:
        self.centre, self.rows = centre, rows
        self.radius = float(between[centre, rows].max())

    def split(self, reach: float, between: np.ndarray, vectors: np.ndarray) -> None:
        """Give each row to the first centre within ``reach``; rows in no one's reach become centres.

        With a ``reach`` of 0, the rows count as one place and are not divided.
        """
        centres: list[int] = []
        inner: list[int] = []
        self.children: list[Node] = []
        centre, left = self.centre, self.rows
        while len(left):
            near = (between[centre, left] <= reach) | (left == centre) | (reach == 0)
            rows, left = left[near], left[~near]
            if len(rows) > LEAF_ROWS and reach > 0:
                inner.append(len(centres))
                centres.append(centre)
                self.children.append(Node(centre, rows, between))
            else:
                centres += [centre, *rows[rows != centre].tolist()]
            centre = int(left[0]) if len(left) else centre
        self.centres, self.inner = np.array(centres), np.array(inner, dtype=np.int64)
        self.vectors = vectors[self.centres]
        self.radii = np.array([c.radius for c in self.children])


class CoverTree:
    """Finds the rows with the largest inner products with a query inside a window."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.ids = ids
        squares = (vectors**2).sum(axis=1)
        self.square = float(squares.max())
        augmented = np.column_stack([vectors, np.sqrt(self.square - squares)])
        between = np.sqrt(np.maximum(2 * self.square - 2 * augmented @ augmented.T, 0))
        # Nearer rows count as one place, which no smaller radius divides.
        place = 1e-6 * self.square**0.5
        self.root = Node(0, np.arange(len(vectors)), between)
        waiting = [(self.root, self.root.radius)]
        while waiting:
            node, reach = waiting.pop()
            reach = reach / 2 if node.radius > place else 0.0
            node.split(reach, between, vectors)
            waiting += [(child, reach) for child in node.children]

    def best(self, query: np.ndarray, usable: np.ndarray, k: int, windows: list[tuple[float, float]]) -> list[list[tuple[float, int]]]:
        """For each window (low, high), the first ``k`` usable rows with ``low`` <= 100 * score <= ``high``, as (score, id).

        Higher scores come first, ties by smaller id. Windows share what one of
        them has learned about a node.
        """
        scale = float(np.sqrt(query @ query / self.square)) if self.square else 0.0
        slack = SLACK * scale * self.square
        least, most = min(low for low, _ in windows), max(high for _, high in windows)
        known: dict[Node, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}

        def judge(node: Node, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            """The usable centres in order, as -score and id, and bounds of the scores below the inner children."""
            scores = node.vectors @ query
            hundredfold = 100 * scores
            fits = first + np.flatnonzero((usable[node.centres] & (hundredfold >= least) & (hundredfold <= most))[first:])
            ids, falling = self.ids[node.centres[fits]], -scores[fits]
            order = np.lexsort((ids, falling))
            # The query, brought to the length of the augmented rows, lies so far from each centre.
            apart = np.sqrt(np.maximum(2 * self.square - 2 * scores[node.inner] / (scale or 1.0), 0))
            upper = scale * (self.square - np.maximum(apart - node.radii, 0) ** 2 / 2) + slack
            lower = scale * (self.square - (apart + node.radii) ** 2 / 2) - slack
            return falling[order], ids[order], upper, lower

        def search(low: float, high: float) -> list[tuple[float, int]]:
            found: list[tuple[float, int]] = []
            nodes: list[tuple[float, int, Node]] = [(-np.inf, 0, self.root)]
            pushed = 0
            while nodes:
                bound, _, node = heappop(nodes)
                floor = -found[-1][0] if len(found) == k else low / 100
                if -bound < floor:
                    break
                if node not in known:
                    # The first centre was judged one level above.
                    known[node] = judge(node, int(node is not self.root))
                falling, ids, upper, lower = known[node]
                begin = int(np.searchsorted(100 * falling, -high))
                for score, vec_id in zip(falling[begin : begin + k].tolist(), ids[begin : begin + k].tolist(), strict=True):
                    if -100 * score >= low:
                        found.append((score, vec_id))
                found = sorted(found)[:k]
                floor = -found[-1][0] if len(found) == k else low / 100
                for i in np.flatnonzero((upper >= floor) & (lower <= high / 100)):
                    pushed += 1
                    heappush(nodes, (-float(upper[i]), pushed, node.children[i]))
            return [(-score, vec_id) for score, vec_id in found]

        return [search(low, high) for low, high in windows]


def usable_rows(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (doubles) of the rows that take part, one per id."""
    vector = F.col("embedding").cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).where(~broken)
    kept = clean.select("vec_id", "label", vector.alias("vector")).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return kept.select("vec_id", "row.*")


def _search(points: DataFrame, asked: DataFrame, trees: int, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows for each row of ``asked`` that have, or don't have, its label.

    ``asked`` has ``anchor_id``, ``positive_id``, ``label``, ``vector`` and the
    window ``low`` to ``high`` of 100 times the score. Returns the two ids,
    ``vec_id``, ``score`` and ``rank``.
    """
    parts = 1 + asked.count() // ANCHOR_ROWS
    key = ["width", "tree", "part"]
    rows = points.select(
        "vec_id", "label", "vector",
        F.size("vector").alias("width"),
        F.pmod(F.xxhash64("vec_id"), F.lit(trees)).alias("tree"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    queries = asked.select(
        "*",
        F.size("vector").alias("width"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))).alias("tree"),
        F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int").alias("part"),
    )

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int, float]] = []
        if len(rows) and len(queries):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            tree = CoverTree(np.stack(rows["vector"]), ids)
            for anchor, asked in queries.groupby("anchor_id"):
                label, vector = asked["label"].iat[0], asked["vector"].iat[0]
                usable = ((labels == label) & (ids != anchor)) if same_label else labels != label
                found = tree.best(vector, usable, k, list(zip(asked["low"], asked["high"], strict=True)))
                out += [(anchor, p, i, s) for p, best in zip(asked["positive_id"], found, strict=True) for s, i in best]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "vec_id", "score"])

    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(search, "anchor_id long, positive_id long, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``
    tells from ``vec_id`` which rows are anchors. A score is the inner product with the anchor. An anchor's
    positives are its ``positives`` highest-scoring other rows of the same
    label. Its negatives for one of them have another label and a score from
    ``low_percent`` to ``high_percent`` of the positive's; the ``negatives``
    highest are returned. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    The search is exact. Rows with a null id, label or vector, an empty vector, or a null, infinite or
    NaN component take no part. Of rows with one id, the one with the smallest
    label, then vector, counts. Vectors of different dimensions never meet. Other
    columns are ignored. A positive without a negative in its window has no row.
    """
    points = cut_lineage(usable_rows(embeddings))
    trees = 1 + points.count() // TREE_ROWS
    anchors = points.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    everything = {"positive_id": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    nearest = _search(points, anchors.withColumns(everything), trees, positives, same_label=True)
    pairs = nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    window = {"low": F.col("positive_score") * low_percent, "high": F.col("positive_score") * high_percent}
    pairs = cut_lineage(pairs.join(anchors, "anchor_id").withColumns(window))
    found = _search(points, pairs.drop("positive_score"), trees, negatives, same_label=False)
    scores = pairs.select("anchor_id", "positive_id", "positive_score")
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
