"""Benchmark decontamination: find benchmark items inside documents, edited ones included.

A passage with at most ``k`` edits of an item with ``m`` characters still
shares ``m - q + 1 - k * q`` of its q-grams, and all of them lie on at most
``k + 1`` neighbouring diagonals (position in the document minus position in
the item).  So shared q-grams are counted in overlapping bands of diagonals;
only regions that reach the bound are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.arrow import small_batches

Q = 12
#: Share of an item's characters that may be edited.
EDITS = 0.06
#: Benchmark characters that are searched for at once; more are searched in turn.
BLOCK_CHARS = 16_000_000
#: Document bytes that are scanned at once.
STEP = 2_000_000
FILTER_BITS = 21
HITS = "array<struct<item:long,start:int,end:int,edits:int>>"

#: Upper case to lower case for ASCII; white space and ASCII punctuation are left out.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_KEEP = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def _folded(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits, and a mask of the bytes they came from."""
    raw = np.frombuffer(text, np.uint8)
    keep = _KEEP[raw]
    return _FOLD[raw[keep]], keep


def _characters(text: bytes) -> np.ndarray:
    """How many characters have begun at each byte.

    An edited passage may begin or end between two bytes of one character, which then belongs to it.
    """
    return np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)


def _grams(text: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes at each position."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    eight = np.ndarray(n + Q - 8, "<u8", np.ascontiguousarray(text), strides=(1,))
    hashed = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(29)
    hashed += eight[Q - 8:]
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    return hashed


class Items:
    """Benchmark items and where each of their q-grams stands."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        self.texts = [_folded((t or "").encode())[0] for t in texts]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        # so many edits that at least one q-gram must be shared
        self.edits = np.minimum((sizes * EDITS).astype(np.int64), np.maximum((sizes - Q) // Q, 0))
        self.least = sizes - Q + 1 - self.edits * Q
        grams = [_grams(t) for t in self.texts]
        all_grams = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(all_grams, kind="stable")
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order]
        self.at = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, np.int64)])[order]
        self.grams, self.first, self.count = np.unique(
            all_grams[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, item and position in the item of every q-gram shared with an item."""
        found = [(np.empty(0, np.int64),) * 3]
        for start in range(0, len(text) - Q + 1, STEP):
            grams = _grams(text[start:start + STEP + Q - 1])
            at = np.flatnonzero(self.seen[grams >> np.uint64(64 - FILTER_BITS)])
            place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
            same = self.grams[place] == grams[at]
            at, place = at[same], place[same]
            n = self.count[place]
            entry = np.repeat(self.first[place] - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append((np.repeat(at, n) + start, self.item[entry], self.at[entry]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def regions(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, and first and last diagonal of each band that reaches the bound."""
        at, item, item_at = self.shared(text)
        if len(at) < self.least.min():
            return
        diagonal = at - item_at + len(text)  # never negative
        width = self.edits[item] + 1
        # bands of twice the width, each overlapping half of the next
        band = diagonal // width
        band, item = np.concatenate([band, band - 1]), np.concatenate([item, item])
        key, count = np.unique(item * (4 * len(text) + 4) + band + 1, return_counts=True)
        item, band = key // (4 * len(text) + 4), key % (4 * len(text) + 4) - 1
        enough = count >= self.least[item]
        for i, b in zip(item[enough], band[enough], strict=True):
            width = self.edits[i] + 1
            yield i, b * width - len(text), (b + 2) * width - len(text)

    def search(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(item id, start byte, end byte, edits) of every item found, best place each."""
        folded, keep = _folded(text)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i, low, high in self.regions(folded) if len(self.grams) else ():
            start = max(low, 0)
            edits, end = align(self.texts[i], folded[start:high + len(self.texts[i]) + self.edits[i]],
                               int(self.edits[i]))
            if edits is not None:
                place = i, (start + end) // max(len(self.texts[i]), 1)
                best[place] = min(best.get(place, (edits, start + end)), (edits, start + end))
        places = np.flatnonzero(keep) if best else None
        found = {(int(self.ids[i]), int(places[max(end - len(self.texts[i]), 0)]),
                  int(places[end - 1]) + 1, edits) for (i, _), (edits, end) in best.items()}
        return sorted(found)


def align(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int | None, int]:
    """Least edits that turn the item into a part of the region, and where that part ends.

    Nothing beyond ``most`` edits is returned.  An exact occurrence is found
    first; otherwise rows of the edit table are kept one at a time.
    """
    exact = region.tobytes().find(item.tobytes())
    if exact >= 0:
        return 0, exact + len(item)
    columns = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)  # a match may start anywhere
    for n, c in enumerate(item, 1):
        step = np.minimum(row[1:] + 1, row[:-1] + (region != c))
        row = np.concatenate([[n], step])
        row = np.minimum.accumulate(row - columns) + columns
        if row.min() > most:
            return None, 0
    end = int(row.argmin())
    return int(row[end]), end


def blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[Items]:
    """Search structures of at most about ``BLOCK_CHARS`` characters, all items together."""
    chars = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for block in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64(text), F.lit(n)) == block)
        pdf = rows.select(F.col(item).alias("i"), F.col(text).alias("t")).dropna().toPandas()
        yield Items(pdf["i"].tolist(), pdf["t"].tolist())


def _searcher(items: Broadcast):
    """A column function that lists the items found in each text."""

    @F.arrow_udf(HITS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for text in batch.to_pylist():
                raw = (text or "").encode()
                found = items.value.search(raw)
                chars = _characters(raw) if found else None
                out.append([{"item": i, "start": int(chars[a]) - 1, "end": int(chars[b - 1]), "edits": e}
                            for i, a, b, e in found])
            yield pa.array(out, pa.list_(pa.struct([
                ("item", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                ("edits", pa.int32())])))

    return search


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "hits"
               ) -> DataFrame:
    """The rows with a new column of benchmark items found: (item, start, end, edits).

    Positions are code points of the original text, end exclusive.  Case, white
    space and ASCII punctuation are ignored.  Items with fewer than ``Q``
    letters and digits are too short to be found; null texts contain nothing.
    """
    share = docs.sparkSession.sparkContext.broadcast
    searches = [_searcher(share(items)) for items in blocks(benchmark)]
    names = [f"__hits_{n}" for n in range(len(searches))]
    rows = small_batches(docs).select(
        "*", *[search(F.col(text)).alias(n) for n, search in zip(names, searches, strict=True)])
    return rows.withColumn(output, F.concat(*names)).drop(*names)


def clean(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text contains no benchmark item."""
    return find_items(docs, benchmark, text, "__hits").where(F.size("__hits") == 0).drop("__hits")
