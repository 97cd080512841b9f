"""Exact best matches for many query vectors: the part that all searches share.

Vectors become integers, so that scores are exact.  The queries go out in blocks
of bounded size, and every task compares its rows of the table with one whole
block.  A search brings its own order of candidates: it promises how much the
ones still to come can score at most, and a query stops as soon as that is not
enough.

The table is read in passes, each with eight times the rows of the one before.
The best scores of one pass are the bar for the next, so tasks hand on few rows
that others beat, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.session import work_location

#: Bytes of the query vectors that are sent to every task at once.
BLOCK_BYTES = 1 << 24
#: Candidates that a task orders at once, and how many of them it scores before it looks up again.
CANDIDATES, STRIDE = 8192, 1024
#: Rows that the first pass reads at least.
FIRST_PASS = 1000
LEVELS = 7
#: Integer scores below this size are exact in floating point.
EXACT = 1 << 53
_ANY_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Query vectors and the best candidates found for them so far.

    A query can ask for several lists at once, one for each of its ranges of
    scores (``low`` to ``high``).  ``same_label`` asks for candidates with the
    query's label or, if false, with another one.
    """

    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    k: int
    low: np.ndarray
    high: np.ndarray
    same_label: bool | None = None
    #: The lowest (score, id) that is still wanted in each list.
    bar: np.ndarray = field(init=False)
    bar_id: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.bar, self.bar_id = self.low.copy(), np.full(self.low.shape, _ANY_ID)
        self.bar[self.low > self.high] = np.inf

    def fresh(self) -> Queries:
        """The same queries and bars, with nothing found yet."""
        new, lists = copy(self), self.low.size
        new.bar, new.bar_id = self.bar.copy(), self.bar_id.copy()
        new.scores, new.found = np.full((lists, self.k), -np.inf), np.full((lists, self.k), _ANY_ID)
        return new

    def offer(self, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        """Take what is wanted from the ``scores`` of some queries with some candidates."""
        fits = ids != self.ids[some, None]
        if self.same_label is not None:
            fits &= (labels == self.labels[some, None]) == self.same_label
        for n in range(self.low.shape[1]):
            bar = self.bar[some, n, None]
            wanted = fits & (scores >= bar) & (scores <= self.high[some, n, None])
            wanted &= (scores > bar) | (ids <= self.bar_id[some, n, None])
            q, c = np.nonzero(wanted)
            if len(q):
                self._keep(some[q] * self.low.shape[1] + n, ids[c], scores[q, c])

    def _keep(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched = np.unique(lists)
        lists = np.concatenate([np.repeat(touched, self.k), lists])
        ids = np.concatenate([self.found[touched].ravel(), ids])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        order = np.lexsort((ids, -scores, lists))
        first = np.searchsorted(lists[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.found[touched] = scores[best], ids[best]
        full = touched[self.scores[touched, -1] > -np.inf]
        self.bar.flat[full], self.bar_id.flat[full] = self.scores[full, -1], self.found[full, -1]


#: Some queries, their order of the candidates, and a function of a position in this order that gives
#: the highest score which each of them can reach from there on.
Walk = tuple[np.ndarray, np.ndarray, Callable[[int], np.ndarray]]
Orders = Callable[[Queries, np.ndarray], Iterator[Walk]]


def walk(queries: Queries, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, orders: Orders) -> None:
    """Offer candidates to each query, in the order of its group, until none can be wanted any more."""
    for members, order, limit in orders(queries, vectors):
        for at in range(0, len(order), STRIDE):
            # scores are integers, so half a point is more than any rounding of the limits
            some = members[limit(at) + 0.5 >= queries.bar[members].min(axis=1)]
            if not len(some):
                break
            next_ones = order[at:at + STRIDE]
            queries.offer(some, ids[next_ones], labels[next_ones], queries.vectors[some] @ vectors[next_ones].T)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Table:
    """Integer vectors, stored so that a small part can be read before the rest."""

    def __init__(self, rows: DataFrame, key: str, vector: str, scale: int, queries: Column,
                 label: Column | None = None) -> None:
        """``floor(scale * x)`` for every component ``x`` of the usable rows.

        Rows with a null key or label, a null vector or a component that is null
        or not finite take no part.  ``queries`` tells which rows are queries.
        """
        self.spark = rows.sparkSession
        self.folder = work_location(self.spark, "vectors")
        usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        label = F.lit(0) if label is None else label
        bits = F.xxhash64(F.col(key).cast("long")).bitwiseAND((1 << 40) - 1)
        zeros = F.bit_count(bits.bitwiseAND(-bits) - 1)
        chosen = rows.where(usable & F.col(key).isNotNull() & label.isNotNull()).select(
            F.col(key).cast("long").alias("id"), label.cast("long").alias("label"),
            F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("vector"),
            F.coalesce(queries, F.lit(False)).alias("query"),
            F.least(F.floor(zeros / 3), F.lit(LEVELS)).cast("int").alias("level"))
        chosen.write.partitionBy("level").parquet(f"{self.folder}/rows")
        schema = "id long, label long, vector array<long>, query boolean, level int"
        self.rows = self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
        most = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))
        sizes = self.rows.groupBy("level").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width"), most.alias("most"),
            F.count_if("query").alias("queries")).collect()
        self.width = max((r["width"] for r in sizes), default=0)
        self.queries = sum(r["queries"] for r in sizes)
        if self.width * max((r["most"] or 0 for r in sizes), default=0) ** 2 >= EXACT:
            raise ValueError(f"components of {vector} are too large for exact scores")
        count = {r["level"]: r["n"] for r in sizes}
        #: (lowest level, highest level, rows) of each pass
        self.passes, top, n = [], LEVELS, 0
        for level in range(LEVELS, -1, -1):
            n += count.get(level, 0)
            if self.passes or n >= FIRST_PASS or level == 0:
                self.passes.append((level, top, n))
                top, n = level - 1, 0

    def sample(self) -> np.ndarray:
        """The vectors of the first pass."""
        low, _, _ = self.passes[0]
        return matrix(self.rows.where(F.col("level") >= low).orderBy("id").limit(8 * FIRST_PASS)
                      .select("vector").toArrow()["vector"], self.width)

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The ids, labels and vectors of all queries, one block of bounded size after the other."""
        n = -(-self.queries * 8 * max(self.width, 1) // BLOCK_BYTES)
        for block in range(n):
            part = self.rows.where("query").where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(n)) == block)
            part = part.select("id", "label", "vector").toArrow()
            if part.num_rows:
                yield part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], self.width)

    def best(self, queries: Queries, orders: Orders, name: str) -> DataFrame:
        """(query, list, rank, query_id, id, score): the ``k`` best of every list, ties by the smaller id.

        ``query`` is a position in ``queries``, ``list`` one in its ranges of scores.
        """
        best = None
        by_score = Window.partitionBy("query", "list").orderBy(F.desc("score"), "id")
        for number, (low, high, n) in enumerate(self.passes):
            part = self.rows.where(F.col("level").between(low, high)).select("id", "label", "vector")
            found = self._scan(part.coalesce(max(1, n // CANDIDATES)), queries, orders)
            found = found if best is None else found.union(best.drop("rank").select(found.columns))
            found = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= queries.k)
            place = f"{self.folder}/{name}-{number}"
            found.write.parquet(place)
            best = self.spark.read.schema(found.schema).parquet(place)
            if low:
                last = best.where(F.col("rank") == queries.k).toArrow()
                at = last["query"].to_numpy(), last["list"].to_numpy()
                queries.bar[at], queries.bar_id[at] = last["score"].to_numpy(), last["id"].to_numpy()
        return best

    def _scan(self, rows: DataFrame, queries: Queries, orders: Orders) -> DataFrame:
        sent, width = self.spark.sparkContext.broadcast((queries, orders)), self.width

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, orders = sent.value
            queries = queries.fresh()
            held: list[pa.RecordBatch] = []

            def look() -> None:
                block = pa.Table.from_batches(held)
                held.clear()
                walk(queries, block["id"].to_numpy(), block["label"].to_numpy(),
                     matrix(block["vector"], width), orders)

            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) >= CANDIDATES:
                    look()
            if held:
                look()
            lists, rank = np.nonzero(queries.scores > -np.inf)
            query, which = np.divmod(lists, queries.low.shape[1])
            columns = [query, which, queries.ids[query], queries.found[lists, rank],
                       queries.scores[lists, rank].astype(np.int64)]
            for at in range(0, len(lists), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c[at:at + (1 << 16)]) for c in columns],
                                                 ["query", "list", "query_id", "id", "score"])

        return rows.mapInArrow(search, "query long, list long, query_id long, id long, score long")

    def collect_blocks(self, schema: str, search: Callable[..., DataFrame]) -> DataFrame:
        """The rows that ``search(name, ids, labels, vectors)`` returns for each block of queries."""
        for number, block in enumerate(self.blocks()):
            search(str(number), *block).write.parquet(f"{self.folder}/found/block={number}")
        if not self.queries:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/found").drop("block")
