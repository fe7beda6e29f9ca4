"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.session import new_run_dir


def _to_smallest(edges: DataFrame, larger_only: bool, path: str) -> DataFrame:
    """Link the neighbours of every node to the smallest among them and itself.

    With ``larger_only`` the neighbours above the node move, else those below
    and the node. The smallest is found with partial sums, written to ``path`` and
    joined back, so Spark can split the join where a node has many neighbours.
    """
    if larger_only:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    least.write.parquet(path)
    least = edges.sparkSession.read.parquet(path)
    moved = edges.where("b > a") if larger_only else edges
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        linked = linked.union(least.select("a", F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every linked node that isn't the smallest of its component.

    ``edges`` has two integer columns. In turns, each node's larger neighbours
    and then its smaller ones are linked to the smallest; the number of turns
    grows with the logarithm of the longest chain. Every turn is written to the
    shared folder, so lost executors cost one turn at most. Null ends and links
    of a node to itself are passed over.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    last, turn = None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last, turn = state, turn + 1
        larger = _to_smallest(edges, True, f"{folder}/{turn}-above")
        larger.write.parquet(f"{folder}/{turn}-moved")
        edges = _to_smallest(spark.read.parquet(f"{folder}/{turn}-moved"), False, f"{folder}/{turn}-below")
