"""Searches over vectors against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyedlog.llm import negatives, topk, vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score int, query int"


def usable(rows, scale, labelled=False):
    return [(r[0], [math.floor(scale * x) for x in r[1]], r[2]) for r in rows
            if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])
            and not (labelled and r[2] is None)]


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def ranked(query, rows, fits=lambda row: True):
    """(score, id) of all rows but the query's own, best first."""
    found = [(dot(query[1], r[1]), r[0]) for r in rows if r[0] != query[0] and fits(r)]
    return sorted(found, key=lambda f: (-f[0], f[1]))


def plain_top(rows, every, k, scale):
    rows = usable(rows, scale)
    return sorted((q[0], n, i, s) for q in rows if q[0] % every == 0
                  for n, (s, i) in enumerate(ranked(q, rows)[:k], 1))


def plain_negatives(rows, every, scale):
    rows, out = usable(rows, scale, True), []
    for a in (r for r in rows if r[0] % every == 0):
        others = ranked(a, rows, lambda r: r[2] != a[2])
        for ps, p in ranked(a, rows, lambda r: r[2] == a[2])[:5]:
            fits = [(s, i) for s, i in others if 30 * ps <= 100 * s <= 90 * ps]
            out += [(a[0], p, n, i, ps, s) for n, (s, i) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Directions in families, many equal vectors, and rows that cannot be scored."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    out = []
    for n in range(2600):
        c = rng.choice(centres)
        out.append([c[i] + rng.gauss(0, rng.choice([0.1, 0.9])) for i in range(12)] if n % 3 else centres[0])
    rows = [(n, v, n % 4) for n, v in enumerate(out)]
    odd = [(-20, [], 1), (-40, [0.0] * 12, 2), (-60, [1.0, 2.0], 3), (-80, None, 1), (None, [1.0] * 12, 1),
           (-100, [1.0, None], 1), (-120, [float("nan")], 2), (-140, [float("-inf")], 2), (-160, [1.0] * 12, None)]
    return [(*r, "x", 0, 0) for r in rows + odd]


@pytest.mark.parametrize("block_bytes", [vectors.BLOCK_BYTES, 12 * 8 * 50])
def test_top_equals_all_pairs(spark, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(vectors, "BLOCK_BYTES", block_bytes)
    found = topk.exact_top(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == plain_top(rows, 20, 7, 64)


def test_negatives_equal_all_pairs(spark, rows):
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 50 == 0)
    expected = plain_negatives(rows, 50, 256)
    assert expected
    assert sorted(map(tuple, found.collect())) == expected


def test_repeated_rows_and_short_tables(spark):
    rows = [(0, [1.0, 0.5], 1, "x", 0, 0), (1, [1.0, 0.5], 1, "x", 0, 0), (1, [1.0, 0.5], 1, "x", 0, 0),
            (2, [0.5, 0.1], 0, "x", 0, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = topk.exact_top(table, F.col("vec_id") == 0, scale=10)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 125), (0, 2, 1, 125), (0, 3, 2, 55)]
    found = negatives.hard_negatives(table, F.col("vec_id") == 0, scale=10)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 125, 55), (0, 1, 1, 2, 125, 55)]


def test_no_rows_or_no_queries(spark, rows):
    for table, queries in ((spark.createDataFrame([], SCHEMA), F.lit(True)),
                           (spark.createDataFrame(rows, SCHEMA), F.lit(None).cast("boolean"))):
        assert topk.exact_top(table, queries).collect() == []
        assert negatives.hard_negatives(table, queries).collect() == []


def test_scores_that_would_not_be_exact(spark):
    table = spark.createDataFrame([(0, [1e12], 1, "x", 0, 0)], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        topk.exact_top(table, F.lit(True))


def test_bounds_end_the_search_early(monkeypatch):
    """In clustered vectors most candidates are never scored."""
    monkeypatch.setattr(vectors, "STRIDE", 128)
    monkeypatch.setattr(negatives, "CLUSTER", 4)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 300, (20, 16))
    points = np.floor(np.repeat(centres, 400, axis=0) + rng.normal(0, 5, (8000, 16)))
    for orders in (topk.ByPivots(points[::100], topk.choose_pivots(points[::7])),
                   negatives.ByClusters(points[::100])):
        some = np.full((80, 1), np.inf)
        queries = vectors.Queries(np.arange(0, 8000, 100), points[::100], np.zeros(80), 10, -some, some).fresh()
        scored = []
        offer = queries.offer
        queries.offer = lambda some, ids, *rest: (scored.append(len(some) * len(ids)), offer(some, ids, *rest))
        for part in np.array_split(np.arange(8000), 4):
            vectors.walk(queries, part, np.zeros(len(part)), points[part], orders)
        best = np.sort(points[::100] @ points.T * (np.arange(8000) != np.arange(0, 8000, 100)[:, None]))
        assert (queries.scores[:, 9] == best[:, -10]).all()
        assert sum(scored) < 0.5 * 80 * 8000
