"""Web archives in the Zstandard form of WARC, written and read back.

An archive starts with a skippable frame that holds a dictionary; then each
record is a frame of its own, so any record can be read alone.  Pages with
equal content are stored once: one record is the response, the others are
revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.llm.arrow import small_batches

DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"
#: A new archive is begun beyond this many compressed bytes, so that one fits a task's memory.
ARCHIVE_BYTES = 8_000_000
DICTIONARY_BYTES = 16_384
#: Records whose first bytes train an archive's dictionary.
TRAINING_RECORDS, TRAINING_BYTES = 64, 4_096
LEVEL = 1
#: Compressed bytes that are decoded at once.
PIECE = 16_384
PAGE = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, payload binary, error string")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit keeps the response's HTTP headers but not its payload."""
    revisit = refers_to is not None
    body = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if page is None else page}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if revisit:
        headers |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": REVISIT}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def archive(records: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """The head of an archive for such records, and the compressor that follows it."""
    samples = [r[:TRAINING_BYTES] for r in records[:TRAINING_RECORDS]]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8, steps=1)
    except zstandard.ZstdError:  # too little to learn from
        return b"", zstandard.ZstdCompressor(level=LEVEL)
    held = trained.as_bytes()
    return (struct.pack("<II", DICTIONARY_FRAME, len(held)) + held,
            zstandard.ZstdCompressor(level=LEVEL, dict_data=trained))


def _plain_path(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if re.match(r"[a-z][a-z0-9+.-]*:", location):
        return pyarrow.fs.FileSystem.from_uri(location)
    return pyarrow.fs.LocalFileSystem(), location


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write pages (page_id, url, html) as archives into a folder that all executors share.

    Of pages with equal content the largest page_id holds the response.  A null
    html is an empty payload.  Files are named by task and appear whole, so a
    repeated task replaces what its first run left.
    """
    content = F.coalesce(F.col("html"), F.lit(""))
    rows = small_batches(pages).select("page_id", "url", content.alias("html"),
                                       F.sha1(content).alias("digest"))
    first = rows.groupBy("digest").agg(F.max("page_id").alias("response"))
    linked = rows.join(first, "digest").select(
        "page_id", "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _plain_path(folder)
        task, n, held, squeeze = TaskContext.get(), 0, io.BytesIO(), None

        def store() -> pa.RecordBatch:
            name = f"{path}/part-{task.partitionId():05d}-{n:05d}.warc.zst"
            draft = f"{path}/draft-{task.taskAttemptId()}-{n}"
            with system.open_output_stream(draft) as out:
                out.write(held.getbuffer())
            system.move(draft, name)
            return pa.RecordBatch.from_pydict({"name": [name], "bytes": [held.tell()]})

        for batch in batches:
            made = [record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
                    for row in batch.to_pylist()]
            if squeeze is None and made:
                head, squeeze = archive(made)
                held.write(head)
            for one in made:
                held.write(squeeze.compress(one))
            if held.tell() > ARCHIVE_BYTES:
                yield store()
                n, held, squeeze = n + 1, io.BytesIO(), None
        if squeeze is not None:
            yield store()

    _plain_path(folder)[0].create_dir(_plain_path(folder)[1], recursive=True)
    linked.mapInArrow(write, "name string, bytes long").write.format("noop").mode("overwrite").save()


def frames(data: bytes) -> Iterator[bytes | str]:
    """The decoded records of an archive; a frame that cannot be decoded gives its error."""
    at, view, expand = 0, memoryview(data), zstandard.ZstdDecompressor()
    while at < len(data):
        head = data[at:at + 8]
        if len(head) == 8 and 0x184D2A50 <= (magic := struct.unpack("<II", head)[0]) <= 0x184D2A5F:
            size = struct.unpack("<II", head)[1]
            held = data[at + 8:at + 8 + size]
            if magic == DICTIONARY_FRAME and at == 0:
                if held.startswith(FRAME):  # the dictionary may itself be compressed
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        try:
            # what follows a frame is copied, so an archive is handed over in small pieces
            frame, out, fed = expand.decompressobj(), [], at
            while not frame.eof and fed < len(data):
                out.append(frame.decompress(view[fed:fed + PIECE]))
                fed = min(fed + PIECE, len(data))
            if not frame.eof:
                yield "cut short"
                return
            at = fed - len(frame.unused_data)
            yield b"".join(out)
        except zstandard.ZstdError as e:
            yield f"bad frame: {e}"
            following = data.find(FRAME, at + 4)
            at = following if following > 0 else len(data)


def parse(data: bytes | str) -> dict:
    """The fields of one record; ``error`` names what is wrong with it, or is null."""
    out = dict.fromkeys(("page_id", "url", "payload_bytes", "payload_digest", "record_type",
                         "refers_to", "payload", "error"))
    if isinstance(data, str):
        return out | {"error": data}
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    page = lambda name: (m := re.fullmatch(rf"<{PAGE}(-?\d+)>", fields.get(name, ""))) and int(m[1])
    length = fields.get("content-length", "")
    if not version.startswith("WARC/1.") or not length.isdigit():
        return out | {"error": "bad header"}
    if rest[int(length):] != b"\r\n\r\n":
        return out | {"error": "bad length"}
    http, _, payload = rest[:int(length)].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    out |= {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"),
            "payload_bytes": int(size[1]) if size else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "record_type": fields.get("warc-type"), "refers_to": page("warc-refers-to")}
    if out["record_type"] == "revisit":
        return out
    if out["payload_bytes"] != len(payload) or out["payload_digest"] != digest(payload):
        out["error"] = "payload differs from its header"
    return out | {"payload": payload}


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """One row per record of all archives in a folder; ``error`` tells what is wrong with one.

    Payloads are always checked, but handed on only if asked for.
    """
    fields = [f for f in pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload", pa.binary()), ("error", pa.string())]) if payload or f.name != "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for frame in frames(data.as_py()):
                    rows.append(parse(frame))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    schema = ", ".join(c for c in RECORD.split(", ") if payload or not c.startswith("payload "))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(read, schema)
