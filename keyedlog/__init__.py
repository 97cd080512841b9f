"""Keyed record logs, weather payloads and stream tables as Spark DataFrame jobs.

The package turns partitioned record logs (key, value, topic, partition,
offset, timestamp) into the results a log-based application needs: replay by
position, routing by key hash, latest value per key, windowed counts with late
data rules, JSON normalisation and Avro payload framing.  Every job is a
DataFrame -> DataFrame function, so Catalyst plans it and Spark distributes it;
streaming variants run the same logic under Structured Streaming.

Sub-packages:

* ``sources``   -- reading logs, commit logs and landed response files.
* ``functions`` -- column expressions: key hashes, text layouts, Avro framing.
* ``operators`` -- DataFrame operators: routing, tables, windows, reports,
  weather parsing and payload decoding.
* ``streaming`` -- Structured Streaming jobs with checkpointed, replay-safe sinks.
* ``plans``     -- named jobs over a folder of tables, each ``(spark, location)``.
"""

__all__ = ["session"]
