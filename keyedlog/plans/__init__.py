"""Named jobs over a folder of tables.

Each job is a function ``(spark, location) -> DataFrame`` that reads the tables
it needs from ``location`` (``<location>/<table>.parquet``), runs, writes the
outputs the job is responsible for under the session's checkpoint folder, and
returns its result table.  Jobs with a fixed answer carry an equivalent SQL text
(``*_SQL`` constants) over the same tables, used to cross-check them.
"""
