"""Options for reading and writing record logs on a Kafka cluster with Spark's connector.

The same operators serve Kafka topics and Parquet datasets because both use
the envelope ``key, value, topic, partition, offset, timestamp``.  These
helpers only build the connector options and casts; the connector package
must be on the classpath where they are used.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_options(servers: str, topics: Iterable[str] | None = None,
                   assign: Mapping[str, Iterable[int]] | None = None,
                   starts: Mapping[str, Mapping[int, object]] | None = None,
                   streaming: bool = False) -> dict[str, str]:
    """Connector options: subscribe to topics or assign partitions, with start positions.

    ``starts`` maps topic -> partition -> 'beginning' | 'end' | offset, as the
    connector's JSON (-2 earliest, -1 latest).  A batch read cannot start at
    the end, so 'end' is only accepted for streams.
    """
    opts = {"kafka.bootstrap.servers": servers}
    if assign:
        opts["assign"] = json.dumps({t: sorted(int(p) for p in ps) for t, ps in assign.items()})
    elif topics:
        opts["subscribe"] = ",".join(topics)
    else:
        raise ValueError("give topics or assign")
    if starts:
        spec = {}
        for topic, parts in starts.items():
            spec[topic] = {}
            for p, s in parts.items():
                if s == "end" and not streaming:
                    raise ValueError("a batch read cannot start at the end")
                spec[topic][str(int(p))] = -2 if s == "beginning" else -1 if s == "end" else int(s)
        opts["startingOffsets"] = json.dumps(spec)
    return opts


def read_kafka(spark: SparkSession, options: Mapping[str, str], streaming: bool = False) -> DataFrame:
    """Records from Kafka as the envelope, key and value as text."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**options).load()
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                      "partition", "offset", "timestamp")


def to_kafka_rows(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Rows in the connector's sink shape: key and value as bytes, plus topic and partition."""
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    elif "topic" in df.columns:
        cols.append(F.col("topic"))
    if "partition" in df.columns:
        cols.append(F.col("partition"))
    return df.select(*cols)
