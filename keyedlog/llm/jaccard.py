"""Similar texts by the Jaccard similarity of their word n-grams.

Shingles are hashed into groups, and a text is the point of its counts per
group.  Two texts share at most the sum of the smaller counts, so a tree of
boxes over these points finds the pairs that can be similar enough; only these
are compared shingle by shingle.

One tree over all texts would compare everything with everything.  Similar texts
must share one of their rarest shingles, and each shared one is a page.  Every
text is first compared with one other: of the texts that stand for its pages,
the one that it shares most pages with.  So a large family of copies costs one
comparison for each copy, not one for each pair.  Trees are then searched only
for pairs of texts that are not connected yet.  Pages with the same smallest
text, which mostly hold the same family, share one tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from keyedlog.llm.arrow import small_batches
from keyedlog.llm.graph import components
from keyedlog.session import WorkTables

#: Words of a shingle, unless a caller asks for others.
SHINGLE = 3
#: Linked if ``100 * intersection >= percent * union``; this is the default percentage.
PERCENT = 90
GROUPS = 64
#: Counters for how frequent shingles are in the corpus, and how many bits of a hash choose one.
COUNTERS_BITS = 20
CHUNKS = 64
#: Points in a leaf of the tree, and boxes in a box.
LEAF, BRANCHES = 32, 8
#: Texts on either side of a search that one task makes; larger trees are split.
BLOCK = 4_000
#: Shingles up to which a text is kept as the list of its finest groups, which tell nearly all shingles apart.
SHORT, FINEST = 512, 1 << 16

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.empty(0, np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: list[str | None], shingle: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``shingle`` words, A-Z as a-z.

    A text with fewer words has its whole sequence of words as one shingle; one
    without words has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return [_NONE for _ in texts]
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(place.max() + 1, _MIX), dtype=np.uint64)
    words = _mixed(np.add.reduceat(_BYTE[data[starts[0]:]] * powers[place], starts - starts[0]))
    step = lambda h, word: _mixed(h * _MIX + word)
    grams = words
    for k in range(1, shingle):
        grams = step(grams[:-1], words[k:]) if len(grams) > 1 else grams[:0]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= shingle:
            out.append(np.unique(grams[a:b - shingle + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for word in words[a:b]:
                whole = step(whole, word)
            out.append(whole)
    return out


def _name(shingles: np.ndarray) -> int:
    """A hash of a set."""
    return int(_mixed(shingles * _MIX).sum(dtype=np.uint64).view(np.int64))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS_BITS)).astype(np.int64)


def _fine_groups(size: int) -> int:
    """Groups for the closer look at a text: a power of two, so that they can be folded into fewer.

    Groups have two to four shingles on average, so a byte holds any count.
    """
    return max(GROUPS, 1 << max(size.bit_length() - 2, 0))


def _frequencies(docs: DataFrame, shingle: int) -> np.ndarray:
    """How many texts have the shingles of each counter, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS_BITS, np.int32)
        for batch in batches:
            found = np.concatenate([*shingle_sets(batch.column(0).to_pylist(), shingle), _NONE])
            np.add.at(total, _counter(found), 1)
        yield rows(dict(enumerate(total.reshape(CHUNKS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.int32)
        yield rows(total)

    def rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()],
                                                         pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    summed = (docs.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema)
              .orderBy("chunk").collect())
    return np.concatenate([np.frombuffer(r["counts"], np.int32) for r in summed])


def _points(docs: DataFrame, frequency: Broadcast, shingle: int, percent: int) -> DataFrame:
    """Per text: its id, a hash of its set (null if empty), size, group counts and rarest shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequency.value
        for batch in batches:
            node, size, counts, fine, finest, rare = [], [], [], [], [], []
            for s in shingle_sets(batch.column("text").to_pylist(), shingle):
                n = len(s)
                size.append(n)
                node.append(_name(s) if n else None)
                most = _fine_groups(n)
                groups = np.bincount((s % np.uint64(most)).astype(np.int64), minlength=most)
                counts.append(groups.reshape(-1, GROUPS).sum(axis=0).astype(np.int32).tobytes())
                fine.append(groups.astype(np.uint8).tobytes())
                finest.append(np.sort(s % np.uint64(FINEST)).astype(np.uint16).tobytes() if n <= SHORT else fine[-1])
                order = np.lexsort((s, often[_counter(s)]))
                rare.append(s[order[:n + percent * n // -100 + 1]].view(np.int64) if n else ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(node, pa.int64()), pa.array(size, pa.int64()),
                 pa.array(counts, pa.binary()), pa.array(fine, pa.binary()),
                 pa.array(finest, pa.binary()), pa.array(rare, pa.list_(pa.int64()))],
                ["id", "node", "size", "counts", "fine", "finest", "rare"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {kind}, node long, size long, counts binary, fine binary, "
                                     "finest binary, rare array<long>")


def _similar(percent: int):
    @F.arrow_udf(BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        """Whether two sets of sorted shingle hashes are linked."""
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return similar


def _possible(percent: int):
    @F.arrow_udf(BooleanType())
    def possible(a: pa.Array, b: pa.Array) -> pa.Array:
        """Whether the group counts of two texts allow a link."""
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.int32).reshape(-1, GROUPS) for c in (a, b))
        return pa.array(_allowed(np.minimum(x, y).sum(axis=1), x.sum(axis=1) + y.sum(axis=1), percent))

    return possible


def _allowed(both, sizes, percent: int):
    return (100 + percent) * both >= percent * sizes


class Groups:
    """A text's shingles by group: counts of all groups, or a list of the finest ones."""

    def __init__(self, data: bytes, listed: bool) -> None:
        self.listed = listed
        self.groups = np.frombuffer(data, np.uint16 if listed else np.uint8)
        if listed:
            self.different = np.unique(self.groups)

    def counts(self, n: int) -> np.ndarray:
        """Shingles in each of ``n`` groups, for a power of two."""
        if self.listed:
            return np.bincount(self.groups % n, minlength=n)
        return self.groups.reshape(-1, n).sum(axis=0)

    def overlap(self, other: Groups) -> int:
        """The most shingles that two texts can share."""
        if self.listed and other.listed:
            both = len(np.intersect1d(self.different, other.different, assume_unique=True))
            return both + min(len(g.groups) - len(g.different) for g in (self, other))
        n = min(len(g.groups) for g in (self, other) if not g.listed)
        return int(np.minimum(self.counts(n), other.counts(n)).sum())


class Tree:
    """An R-tree over points of counts: each box has the largest count per group and a range of sizes."""

    def __init__(self, size: np.ndarray, counts: np.ndarray) -> None:
        # slabs of similar size, and within them points that are alike in the first groups
        slab = np.argsort(np.argsort(size, kind="stable")) // (LEAF * BRANCHES)
        self.order = np.lexsort((*counts.T[3::-1], slab))
        low = high = size[self.order]
        boxes = counts[self.order]
        self.levels = []
        for width in [LEAF] + [BRANCHES] * len(size).bit_length():
            starts = np.arange(0, len(low), width)
            boxes = np.maximum.reduceat(boxes, starts)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((boxes, low, high))
            if len(starts) == 1:
                break

    def leaves(self, size: int, counts: np.ndarray, percent: int) -> Iterator[np.ndarray]:
        """The points of every leaf that can hold a text linked with the given one."""
        near = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            boxes, low, high = self.levels[level]
            near = near[near < len(low)]
            fits = (percent * low[near] <= 100 * size) & (percent * size <= 100 * high[near])
            near = near[fits]
            near = near[_allowed(np.minimum(boxes[near], counts).sum(axis=1), low[near] + size, percent)]
            if level:
                near = (near[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
        for leaf in near:
            yield self.order[leaf * LEAF:(leaf + 1) * LEAF]


def search_tree(size: np.ndarray, part: np.ndarray, counts: np.ndarray, wanted: np.ndarray, others: np.ndarray,
                percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each wanted point, the positions of others that can be linked with it and are in another part."""
    tree = Tree(size[others], counts[others])
    for x in wanted:
        for leaf in tree.leaves(size[x], counts[x], percent):
            y = others[leaf]
            y = y[part[y] != part[x]]
            y = y[_allowed(np.minimum(counts[y], counts[x]).sum(axis=1), size[y] + size[x], percent)]
            if len(y):
                yield x, y


def _search_families(rows: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (a, b) that can be linked, from the texts of each (family, i, j).

    With ``closest``, each text only comes with the one that it may share most with.
    Otherwise, the groups of short texts are listed.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = ("family", "i", "j")

        def pairs() -> pa.RecordBatch:
            family = pa.Table.from_batches(held)
            held.clear()
            node = family["node"].to_numpy()
            size = family["size"].to_numpy()
            groups = [Groups(data, not closest and n <= SHORT)
                      for data, n in zip(family["groups"].to_pylist(), size, strict=True)]
            counts = np.array([g.counts(GROUPS) for g in groups], np.int64)
            sides = [np.flatnonzero(family[side].to_numpy()) for side in ("wanted", "other")]
            both = np.isin(np.arange(len(node)), sides[0]) & np.isin(np.arange(len(node)), sides[1])
            out = {}
            for x, ys in search_tree(size, family["part"].to_numpy(), counts, *sides, percent):
                for y in ys:
                    # two texts on both sides meet twice
                    if not closest and both[x] and both[y] and node[x] > node[y]:
                        continue
                    shared = groups[x].overlap(groups[y])
                    if _allowed(shared, size[x] + size[y], percent):
                        place, share = x if closest else (x, y), shared / (size[x] + size[y])
                        out[place] = max(out.get(place, (0, 0, 0)), (share, *sorted((node[x], node[y]))))
            return pa.RecordBatch.from_arrays(
                [pa.array([int(pair[n]) for pair in out.values()], pa.int64()) for n in (1, 2)], ["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in key])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                piece = batch.slice(a, b - a)
                if held and any(held[-1].column(c)[0] != piece.column(c)[0] for c in key):
                    yield pairs()
                held.append(piece)
        if held:
            yield pairs()

    return (rows.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
            .mapInArrow(search, "a long, b long"))


def _by_size(shared: DataFrame, fits: Callable[[Column, Column], Column]) -> DataFrame:
    """Every page (node, size, page) split where the next larger text is too large to be linked.

    Texts that are alone then are left out.  Most texts that share a page by
    chance differ in size, so few of them are left to compare.
    """
    order = Window.partitionBy("page").orderBy("size")
    near = lambda other: F.col(other).isNotNull() & fits(F.col("size"), F.col(other))
    known = shared.select("*", F.lag("size").over(order).alias("before"), F.lead("size").over(order).alias("after")
                          ).select("*", near("before").alias("follows"), near("after").alias("leads"))
    least = F.max(F.when(~F.col("follows"), F.col("size"))).over(order)
    return known.withColumn("least", least).where("follows OR leads").select(
        "node", "size", F.xxhash64("page", "least").alias("page"))


def _families_apart(crowded: DataFrame, parts: DataFrame, stored: Callable[[DataFrame, str], DataFrame]
                    ) -> DataFrame:
    """The texts that share a page but are not connected yet, dealt out to searches of bounded size.

    A search has one block of texts outside the largest part of its family
    (``wanted``), and one of all texts (``other``).
    """
    part = F.coalesce("component", "node").alias("part")
    members = stored(crowded.select("page", "family", "node", "size").join(parts, "node", "left").select(
        "page", "family", "node", "size", part), "members")
    divided = members.groupBy("page").agg((F.min("part") != F.max("part")).alias("divided")).where("divided")
    members = stored(members.join(divided, "page", "left_semi").drop("page").distinct(), "divided")
    families = (members.groupBy("family", "part").agg(F.count(F.lit(1)).alias("m")).groupBy("family").agg(
        F.max(F.struct("m", "part")).alias("main"), F.sum("m").alias("all")))
    apart = F.col("part") != F.col("main.part")
    rests, alls = (F.greatest(F.ceil(n / BLOCK), F.lit(1)) for n in (F.col("all") - F.col("main.m"), F.col("all")))
    block = lambda n: F.pmod(F.xxhash64("node"), n)
    upto = lambda n: F.sequence(F.lit(0).cast("bigint"), n - 1)
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    places = F.transform(upto(rests), lambda i: pair(i, block(alls)))
    places = F.when(apart, F.array_union(places, F.transform(upto(alls), lambda j: pair(block(rests), j)))
                    ).otherwise(places)
    return members.join(families, "family").withColumn("place", F.explode(places)).select(
        "family", "place.i", "place.j", "node", "size", "part",
        (apart & (F.col("place.i") == block(rests))).alias("wanted"),
        (F.col("place.j") == block(alls)).alias("other"))


def link(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
         percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) per row.

    Texts are linked if their sets of shingles of ``shingle`` words have a
    Jaccard similarity of ``percent`` hundredths or more.

    ``component_id`` is the smallest key that can be reached over links.  Texts
    without words are linked with nothing and keep their own key.  Repeated
    rows stay repeated.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "similar-texts")
    stored = tables.store

    texts = small_batches(docs).select(F.col(key).alias("id"), F.col(text).alias("text"))
    often = spark.sparkContext.broadcast(_frequencies(texts.select("text"), shingle))
    points = stored(_points(texts, often, shingle, percent), "points")
    # one point for all texts with the same shingles
    nodes = stored(points.where("node IS NOT NULL").dropDuplicates(["node"]), "nodes")
    rows = stored(points.select("id", "node", "size"), "rows")
    tables.drop("points")

    fits = lambda a, b: percent * F.greatest(a, b) <= 100 * F.least(a, b)
    shared = stored(_by_size(nodes.select("node", "size", F.explode("rare").alias("page")), fits), "shared")
    member = F.struct("node", "size")
    pages = (shared.groupBy("page").agg(
        F.count(F.lit(1)).alias("n"), F.min(member).alias("first"), F.max(member).alias("last"),
        F.min(F.struct("size", "node"))["node"].alias("family"),
        F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
        # pages with the same texts would find the same pairs
        .groupBy("n", "members", "first", "last", "family").agg(
            F.min("page").alias("page"), F.count(F.lit(1)).alias("pages")))
    pages = stored(pages, "pages")
    twos = pages.where("n = 2").where(fits(F.col("first.size"), F.col("last.size"))).select(
        F.col("first.node").alias("a"), F.col("last.node").alias("b"))
    crowded = stored(shared.join(pages.where("n > 2").select("page", "first", "family", "pages"), "page"), "crowded")
    closest = F.max(F.struct("pages", "a"))
    stars = (crowded.where("node <> first.node").where(fits(F.col("size"), F.col("first.size")))
             .groupBy(F.col("first.node").alias("a"), F.col("node").alias("b")).agg(F.sum("pages").alias("pages"))
             .groupBy("b").agg(closest.alias("closest")).select("closest.a", "b"))
    counts = nodes.select("node", "counts")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are linked; only texts in pairs that can be are read again."""
        a, b = (counts.toDF(x, f"counts_{x}") for x in "ab")
        pairs = stored(pairs.distinct().join(a, "a").join(b, "b").where(
            _possible(percent)("counts_a", "counts_b")).select("a", "b"), f"{name}-possible")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        ids = nodes.join(wanted, "node", "left_semi").select("id", "node")
        sets = stored(_sets(texts.join(ids, texts["id"].eqNullSafe(ids["id"])).select("node", "text"), shingle)
                      .dropDuplicates(["node"]), f"{name}-sets")
        a, b = (sets.toDF(x, f"set_{x}") for x in "ab")
        linked = stored(pairs.join(a, "a").join(b, "b").where(_similar(percent)("set_a", "set_b"))
                        .select("a", "b"), f"{name}-links")
        tables.drop(f"{name}-sets")
        return linked

    links = verified(twos.union(stars), "first")
    # each text's closest one alone connects nearly all, so few pairs are left for the search of all
    for name, groups in (("closest", "fine"), ("all", "finest")):
        apart = _families_apart(crowded, components(links), lambda rows, of, name=name: stored(rows, f"{name}-{of}"))
        groups = nodes.select("node", F.col(groups).alias("groups"))
        found = _search_families(apart.join(groups, "node"), percent, name == "closest")
        links = links.union(verified(found, name))
    parts = components(links)
    tables.drop(*tables.names - {"rows"})

    group = F.coalesce("component", "node")
    classes = rows.join(parts, "node", "left").select(
        "id", "size", group.alias("group"))
    least = classes.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("least"))
    return classes.join(least, "group", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.coalesce("least", "id").alias("component_id"))


def _sets(texts: DataFrame, shingle: int) -> DataFrame:
    """(node, shingles) from (node, text); a text whose set is another one is left out."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            nodes = batch.column("node").to_pylist()
            same = [(n, s.tobytes()) for n, s in zip(nodes, sets, strict=True)
                    if len(s) and _name(s) == n]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in same], pa.int64()), pa.array([s for _, s in same], pa.binary())],
                ["node", "shingles"])

    return texts.mapInArrow(build, "node long, shingles binary")
