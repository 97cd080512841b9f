"""Connected components by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.session import work_location


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its smallest node.

    Each round joins every node with its smallest neighbour and keeps only the
    edges between what is left, so that edges vanish fast even in long chains.
    Every round is stored in the shared folder, which ends its lineage.
    """
    spark = edges.sparkSession
    folder = work_location(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    left = stored(edges.where("a <> b").select("a", "b").distinct(), "edges-0")
    labels, n = None, 0
    while not left.isEmpty():
        n += 1
        both = left.union(left.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.first("a"), F.min("b")).alias("parent")), f"parents-{n}")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            labels = stored(labels.join(parents, labels["component"] == parents["node"], "left").select(
                labels["node"], F.coalesce("parent", "component").alias("component")), f"labels-{n}")
        a, b = (parents.select(F.col("node").alias(x), F.col("parent").alias(f"p{x}")) for x in "ab")
        left = stored(left.join(a, "a").join(b, "b").where("pa <> pb").select(
            F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), f"edges-{n}")
    return labels if labels is not None else left.select(
        F.col("a").alias("node"), F.col("b").alias("component"))
