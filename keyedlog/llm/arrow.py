"""Bounded batches for work in Python.

Spark sends rows to Python workers in batches of a fixed number of rows.
Documents vary from a word to a book, so these jobs ask for small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS = 500


def small_batches(rows: DataFrame) -> DataFrame:
    """The same rows, after limiting the session's batches to ``ROWS`` records."""
    conf = rows.sparkSession.conf
    current = int(conf.get(SETTING, "10000"))
    if current <= 0 or current > ROWS:
        conf.set(SETTING, str(ROWS))
    return rows
