"""Tables that outlast a run and grow by whole appends.

An append writes its rows to a folder of their own and then a small commit file.
Readers follow the commit files alone, so rows that a stopped run left behind
never count.  An append has a name: a run that is repeated after a crash skips
the appends that it had finished and makes the others anew.  A table has one
writer at a time.  Files are never changed or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _storage(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _commits(spark: SparkSession, folder: str) -> str:
    """The folder of the commit files, made if it is missing."""
    fs, place = _storage(spark, f"{folder}/commits")
    fs.mkdirs(place)
    return f"{folder}/commits"


def _write(rows: DataFrame, place: str, partition_by: Sequence[str]) -> None:
    rows.write.partitionBy(*partition_by).parquet(place)


def _commit(spark: SparkSession, folder: str, part: str) -> None:
    """Write the commit file under a hidden name first, so that it appears whole."""
    commits = _commits(spark, folder)
    fs, hidden = _storage(spark, f"{commits}/.{part}")
    file = fs.create(hidden)
    file.write(bytearray(part.encode()))
    file.close()
    fs.rename(hidden, _storage(spark, f"{commits}/{part}")[1])


def finished(spark: SparkSession, folder: str) -> dict[str, str]:
    """The folder of the rows of every finished append, by name and in order of names."""
    fs, place = _storage(spark, f"{folder}/commits")
    if not fs.exists(place):
        return {}
    parts = sorted(status.getPath().getName() for status in fs.listStatus(place))
    return {part.rpartition("~")[0]: f"{folder}/rows/append={part}" for part in parts if not part.startswith(".")}


def append(rows: DataFrame, folder: str, name: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Append ``rows`` to the table, unless an append of this name is finished."""
    spark = rows.sparkSession
    if name is not None and name in finished(spark, folder):
        return
    part = f"{name or uuid.uuid4().hex}~{uuid.uuid4().hex[:8]}"
    _write(rows, f"{folder}/rows/append={part}", partition_by)
    _commit(spark, folder, part)


def _read(spark: SparkSession, folder: str, places: Iterable[str], schema: str | StructType) -> DataFrame:
    places, empty = list(places), spark.createDataFrame([], schema)
    if not places:
        return empty
    return spark.read.schema(schema).option("basePath", f"{folder}/rows").parquet(*places).select(*empty.columns)


def read(spark: SparkSession, folder: str, schema: str | StructType,
         names: Iterable[str] | None = None) -> DataFrame:
    """All rows of finished appends, or those of some names; none if there is no table yet."""
    places = finished(spark, folder)
    return _read(spark, folder, places.values() if names is None else [places[n] for n in names], schema)


def read_stream(spark: SparkSession, folder: str, per_batch: int | None = None) -> DataFrame:
    """A stream of the appends that finish; ``read_batch`` turns its batches into rows.

    Only finished appends arrive, and each arrives once, which a stream over the
    data files themselves cannot promise after a crash.
    """
    reader = spark.readStream
    if per_batch:
        reader = reader.option("maxFilesPerTrigger", per_batch)
    return reader.text(_commits(spark, folder))


def read_batch(batch: DataFrame, folder: str, schema: str | StructType) -> DataFrame:
    """The rows of the appends in one batch of ``read_stream``."""
    return _read(batch.sparkSession, folder, [f"{folder}/rows/append={r.value}" for r in batch.collect()], schema)


def replace(rows: DataFrame, folder: str, version: int | None = None) -> None:
    """Store ``rows`` as the whole table.  Readers see the old version until the new one is finished.

    ``version`` is one more than the last by default; a finished one is not written again.
    """
    if version is None:
        version = int(max(finished(rows.sparkSession, folder), default=-1)) + 1
    append(rows, folder, f"{version:012d}")


def current(spark: SparkSession, folder: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """The table's newest version, or the newest one before a given one."""
    places = finished(spark, folder)
    names = [n for n in places if before is None or int(n) < before]
    return _read(spark, folder, [places[max(names)]] if names else [], schema)
