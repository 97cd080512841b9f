"""Hard negatives: rows that look like an anchor but have another label.

Anchors that point in similar directions share one list.  For a cluster with
centre ``c`` whose members are within the angle ``w`` of it, no member scores a
candidate higher than ``cos(angle(candidate, c) - w)`` allows.  The candidates are
sorted by this bound once for the cluster; every member walks down the list and
stops where the bound shows that nothing below can be on its own lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.vectors import Queries, Table, Walk

#: Anchors of a cluster, on average.
CLUSTER = 64
ROUNDS = 5


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


class ByClusters:
    """Candidates in order of the angle that they can have to any anchor of a cluster."""

    def __init__(self, anchors: np.ndarray) -> None:
        directions, self.lengths = _directions(anchors)
        centres = directions[::CLUSTER].copy()
        for _ in range(ROUNDS):
            nearest = (directions @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, directions)
            centres = np.where(sums.any(axis=1)[:, None], _directions(sums)[0], centres)
        nearest = (directions @ centres.T).argmax(axis=1)
        self.clusters = []
        for n in np.unique(nearest):
            members = np.flatnonzero(nearest == n)
            # a zero vector has no direction and scores 0 with everything
            angles = np.arccos(np.clip(directions[members] @ centres[n], -1, 1))[self.lengths[members] > 0]
            self.clusters.append((members, centres[n], angles.max(initial=0)))

    def __call__(self, queries: Queries, vectors: np.ndarray) -> Iterator[Walk]:
        towards, size = _directions(vectors)
        for members, centre, width in self.clusters:
            angle = np.arccos(np.clip(towards @ centre, -1, 1))
            reach = size * np.cos(np.maximum(angle - width, 0))
            order = np.argsort(-reach)
            yield members, order, lambda at, r=reach[order], m=members: self.lengths[m] * r[at]


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the rows with its label that score highest.  For
    each of them, the negatives are the highest rows with another label whose
    score is ``least`` to ``most`` hundredths of the positive's: close enough to
    be hard, not so close that the label may be wrong.  Scores, ties, repeated
    rows and unusable vectors are as in ``topk.exact_top``; rows without a label
    take no part.
    """
    table = Table(rows, key, vector, scale, anchors, F.col(label))

    def search(name: str, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> DataFrame:
        orders = ByClusters(vectors)
        any_score = np.full((len(ids), 1), np.inf)
        near = table.best(Queries(ids, vectors, labels, positives, -any_score, any_score, True),
                          orders, f"positives-{name}").select(
            "query", (F.col("rank") - 1).cast("long").alias("list"), F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"))
        scores = near.select("query", "list", "positive_score").toArrow()
        at, score = (scores["query"].to_numpy(), scores["list"].to_numpy()), scores["positive_score"].to_numpy()
        low, high = np.full((2, len(ids), positives), np.inf)
        high[:] = -np.inf
        low[at], high[at] = -(-least * score // 100), most * score // 100
        far = table.best(Queries(ids, vectors, labels, negatives, low, high, False), orders, f"negatives-{name}")
        return far.join(near, ["query", "list"]).select(
            F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"))

    return table.collect_blocks("anchor_id long, positive_id long, rank int, negative_id long, "
                                "positive_score long, negative_score long", search)
