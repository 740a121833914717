"""Chains in which each chosen row decides the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.session import work_dir


def follow_chains(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Every ``node`` reached from ``starts`` over ``links`` (``node``, ``next``).

    Each node has one link at most.  Jumps are doubled until none is left, so a
    chain of a million steps takes twenty rounds; then the jumps are taken from
    the longest to the shortest, each from all nodes reached so far.  No task
    holds a chain.
    """
    spark, folder = links.sparkSession, work_dir(links.sparkSession, "jumps")
    jumps, step = [], links.select("node", "next")
    while True:
        path = f"{folder}/{len(jumps)}"
        step.write.parquet(path)
        step = spark.read.parquet(path)
        if step.isEmpty():
            break
        jumps.append(step)
        step = step.join(step.select(F.col("node").alias("next"), F.col("next").alias("after")), "next").select("node", F.col("after").alias("next"))
    reached = starts.select("node")
    for jump in reversed(jumps):
        reached = reached.union(reached.join(jump, "node").select("next"))
    return reached
