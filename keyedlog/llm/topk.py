"""Exact top-k search by inner product with a table of distances to pivots.

The distances of every candidate and every query to a few pivots are known
before any score is.  By the triangle inequality, the largest difference between
the two rows of the table is the least distance that query and candidate can
have, and so bounds their score.  Candidates are scored in order of this bound;
the search ends when the best bound left is below the last score on the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame

from keyedlog.llm.vectors import Queries, Table, Walk

PIVOTS = 16
#: Queries near the same pivot that are searched together.
GROUP = 64


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Vectors that are far apart: each is the one farthest from those chosen before."""
    chosen, nearest = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class ByPivots:
    """Candidates in order of the score that their distances to the pivots allow."""

    def __init__(self, queries: np.ndarray, pivots: np.ndarray) -> None:
        self.pivots, self.table, self.squares = pivots, distances(queries, pivots), (queries ** 2).sum(axis=1)
        near = np.argsort(self.table.argmin(axis=1), kind="stable")
        self.groups = [near[i:i + GROUP] for i in range(0, len(near), GROUP)]

    def __call__(self, queries: Queries, vectors: np.ndarray) -> Iterator[Walk]:
        table, squares = distances(self.pivots, vectors), (vectors ** 2).sum(axis=1)
        for group in self.groups:
            apart, difference = np.zeros((2, len(group), len(vectors)))
            for to_queries, to_vectors in zip(self.table[group].T, table, strict=True):
                np.subtract(to_queries[:, None], to_vectors, out=difference)
                np.maximum(apart, np.abs(difference, out=difference), out=apart)
            reach = (self.squares[group, None] + squares - apart ** 2) / 2
            left = np.flatnonzero((reach + 0.5 >= queries.bar[group]).any(axis=0))
            order = left[np.argsort(-reach[:, left].max(axis=0))]
            # the most that each query can reach from each position on
            most = np.maximum.accumulate(reach[:, order[::-1]], axis=1)[:, ::-1]
            yield group, order, lambda at, most=most: most[:, at]


def exact_top(rows: DataFrame, queries: Column, k: int = 20, scale: int = 64, key: str = "vec_id",
              vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the highest scores for each query.

    A score is the inner product of two vectors whose components are
    ``floor(scale * x)``.  ``queries`` tells which rows are queries; every row
    with another key is a candidate.  Ties go to the smaller key, and repeated
    rows are candidates as often as they occur.  Rows whose key or vector is
    null, or whose vector has a component that is null or not finite, take no
    part; shorter vectors end in zeros.
    """
    table = Table(rows, key, vector, scale, queries)
    if not table.queries:
        pivots = np.zeros((0, 0))
    else:
        pivots = choose_pivots(table.sample())

    def search(name: str, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> DataFrame:
        any_score = np.full((len(ids), 1), np.inf)
        wanted = Queries(ids, vectors, labels, k, -any_score, any_score)
        return table.best(wanted, ByPivots(vectors, pivots), name).select("query_id", "rank", "id", "score")

    return table.collect_blocks("query_id long, rank int, id long, score long", search)
