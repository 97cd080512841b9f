"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (log timestamps are UTC
# instants), adaptive execution for runtime coalescing and skew splitting.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(app: str = "keyedlog", master: str | None = None,
                   shuffle_partitions: int | None = None,
                   extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in BASE_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    already set on the context).  Only when neither is set, as in a local test
    session, a fresh folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="keyedlog-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other trouble with the storage is raised."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under a folder that jobs append to; none while nothing is finished there."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def work_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Intermediate tables of one job run, in a new folder of their own.

    Only tables that were stored here can be dropped.  What was read from a
    dropped table must be stored by then.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = work_location(spark, name)
        self.names: set[str] = set()

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Write the rows, and read them from there from now on."""
        rows.write.parquet(f"{self.folder}/{name}")
        self.names.add(name)
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Free the storage of tables that are no longer read."""
        for name in names:
            self.names.remove(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
