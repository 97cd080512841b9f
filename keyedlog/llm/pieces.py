"""SentencePiece encoding that knows where every piece came from.

A SentencePiece model first normalises a text by a compiled character map and
then cuts the result into pieces, so a piece's position in the normalised text
is not its position in the original.  Here the normaliser is a longest-prefix
replacement that records, for every normalised byte, the original byte it
stands for.  The library only segments what is already normalised.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.arrow import small_batches

SPACE = "▁"
#: Segmented words that a worker keeps from one batch or task to the next.
REMEMBERED = 500_000
RESULT = "struct<ids:array<int>,ends:array<int>,decoded:string>"


def _fields(message: bytes) -> Iterator[tuple[int, int, int | bytes, bytes]]:
    """Number, wire type, value and raw bytes of each field of a protocol buffer message."""
    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        start = at
        tag, at = varint(at)
        kind = tag & 7
        if kind == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = message[at:at + size], at + size
        yield tag >> 3, kind, value, message[start:at]


def compiled_rules(charsmap: bytes) -> dict[bytes, bytes]:
    """The replacements stored in a compiled character map.

    The map is a double-array trie over source bytes, whose values point into
    a list of zero-terminated replacements.
    """
    if not charsmap:
        return {}
    (size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{size // 4}I", charsmap, 4)
    texts = charsmap[4 + size:]
    child = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    rules, open_nodes = {}, [(b"", child(units[0]))]
    while open_nodes:
        prefix, node = open_nodes.pop()
        for byte in range(1, 256):
            at = node ^ byte
            if at >= len(units) or units[at] & 0x800000FF != byte:
                continue
            key, below = prefix + bytes([byte]), at ^ child(units[at])
            if units[at] & 0x100:
                start = units[below] & 0x7FFFFFFF
                rules[key] = texts[start:texts.index(b"\0", start)]
            open_nodes.append((key, below))
    return rules


class Encoder:
    """Normalises, segments and decodes texts with one model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = next((v for n, _, v, _ in _fields(model) if n == 3), b"")
        options = {n: v for n, _, v, _ in _fields(spec)}
        self.rules = compiled_rules(options.get(2, b""))
        self.prefix, self.squeeze, escape = (bool(options.get(n, 1)) for n in (3, 4, 5))
        if not escape or any(n == 2 and dict((a, v) for a, _, v, _ in _fields(t)).get(24)
                             for n, _, t, _ in _fields(model)):
            raise ValueError("models that keep spaces, or put them after words, are not supported")
        sources = sorted((k.decode() for k in self.rules), key=len, reverse=True)
        self.source = re.compile("|".join(map(re.escape, sources))) if sources else None
        # the same pieces behind a normaliser that changes nothing
        plain = b"\x0a\x08identity\x18\x00\x20\x00\x28\x00"
        bare = b"".join(raw for n, _, _, raw in _fields(model) if n != 3)
        self.segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=bare + b"\x1a" + bytes([len(plain)]) + plain)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.sizes = np.array([1 if self.library.is_byte(i) else len(p.encode())
                               for i, p in enumerate(pieces)], np.int32)
        self.spaces = np.array([p.count(SPACE) for p in pieces], np.int32)
        self.unknown = self.library.unk_id()
        # no piece crosses into a new word, so words can be segmented one by one
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.words: dict[str, bytes] = {}

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text and, per normalised byte and at its end, the original byte.

        Without rules and squeezing, only the leading space shifts positions,
        and the second value is None.
        """
        if not text:
            return "", None
        if self.source is None and not self.squeeze and SPACE not in text:
            return (SPACE if self.prefix else "") + text.replace(" ", SPACE), None
        parts, at, done = [], 0, 0
        for m in self.source.finditer(text) if self.source else ():
            for c in text[done:m.start()]:
                parts.append((c, at))
                at += len(c.encode())
            parts.extend((c, at) for c in self.rules[m[0].encode()].decode())
            at, done = at + len(m[0].encode()), m.end()
        for c in text[done:]:
            parts.append((c, at))
            at += len(c.encode())
        if self.squeeze:
            while parts and parts[-1][0] == " ":
                at = parts.pop()[1]
            parts = [p for i, p in enumerate(parts)
                     if p[0] != " " or i and parts[i - 1][0] != " "]
        if self.prefix and parts:
            parts.insert(0, (" ", parts[0][1]))
        out = "".join(c for c, _ in parts).replace(" ", SPACE)
        starts = [a for c, a in parts for _ in range(3 if c == " " else len(c.encode()))]
        return out, np.array([*starts, at], np.int64)

    def cut(self, normal: str) -> list[str]:
        """A normalised text in parts that no piece crosses: words with the spaces before them."""
        if not self.by_word:
            return [normal] if normal else []
        if "\0" not in normal:
            words = normal.replace(SPACE, "\0" + SPACE).split("\0")
            if SPACE not in words:
                return words if words[0] else words[1:]
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", normal)

    def segment(self, normal: list[str]) -> list[np.ndarray]:
        """Ids of normalised texts; each new word is segmented once."""
        cuts = [self.cut(text) for text in normal]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = list({w for cut in cuts for w in cut if w not in self.words})
        self.words.update((w, array("i", ids).tobytes()) for w, ids in zip(
            new, self.segmenter.encode(new, num_threads=1), strict=True))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, cut)), np.int32)
                for cut in cuts]

    def encode(self, texts: list[str], end: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids, and where each piece ends in the text's UTF-8 bytes.

        A piece begins where the one before it ends.  ``end`` adds the end id,
        which covers nothing.
        """
        out = []
        normal = [self.normalize(text) for text in texts]
        for (text, origin), ids in zip(normal, self.segment([n for n, _ in normal]), strict=True):
            sizes = self.sizes[ids]
            if (ids == self.unknown).any():  # neighbouring unknown characters form one piece
                ids = np.array(self.segmenter.encode(text), np.int32)
                pieces = self.segmenter.encode(text, out_type=str)
                sizes = np.array([len(p.encode()) if i == self.unknown else self.sizes[i]
                                  for i, p in zip(ids, pieces, strict=True)], np.int32)
            if origin is None:
                # a space has one byte in the text and three when normalised; the first is added
                ends = np.cumsum(sizes - 2 * self.spaces[ids], dtype=np.int64) - self.prefix
            else:
                ends = origin[np.cumsum(sizes, dtype=np.int64)]
            if end:
                ids = np.append(ids, np.int32(self.library.eos_id()))
                ends = np.append(ends, ends[-1] if len(ends) else 0)
            out.append((ids, ends.astype(np.int32)))
        return out


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", output: str = "pieces",
                 end: bool = True) -> DataFrame:
    """The rows with a new column of ``ids``, ``ends`` and the ``decoded`` text.

    ``model`` is the content of a SentencePiece model file.  ``ends`` are the
    end positions of the pieces in the text's UTF-8 bytes.  A null text is
    encoded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def lists(arrays: list[np.ndarray]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))

    @F.arrow_udf(RESULT)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for batch in batches:
            ids, ends = zip(*encoder.encode([t or "" for t in batch.to_pylist()], end), strict=True)
            decoded = pa.array([encoder.library.decode(i.tolist()) for i in ids], pa.string())
            yield pa.StructArray.from_arrays(
                [lists(ids), lists(ends), decoded], ["ids", "ends", "decoded"])

    return small_batches(docs).withColumn(output, encode(F.col(text)))
