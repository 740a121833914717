"""Shared steps of the operators that link rows: stored tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read again.

    Later steps don't repeat its work, and survive the loss of an executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the undirected edges ``(a, b)``.

    A component is named by its smallest node.  Alternates two steps until
    nothing changes: every node's larger neighbours, then its smaller ones,
    are linked to the smallest neighbour.  The number of rounds grows with the
    logarithm of a component's size; minima are combined before the shuffle,
    and joins on a node with many neighbours can be split.
    """
    edges = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least)).distinct()
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
        before = now
