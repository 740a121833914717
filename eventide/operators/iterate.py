"""Iteration with a feedback edge.

``feed_back`` runs a caller's step in rounds: it is applied to every row at
least once, results that pass one predicate go round again, and those that pass
another are emitted.  Where the result of all rounds follows from a row's first
value, as in ``countdown``, no rounds are needed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import work_dir


def feed_back(rows: DataFrame, step: Callable[[DataFrame], DataFrame], again: Column, emit: Column) -> DataFrame:
    """The rows emitted when ``step`` is repeated on those that go round again.

    ``step`` returns the columns of ``rows`` and may join, group or drop rows.
    Each round is stored, so a lost executor repeats one round at most.  The
    loop ends when no row is fed back.
    """
    spark, folder, rounds = rows.sparkSession, work_dir(rows.sparkSession, "rounds"), []
    while True:
        rounds.append(f"{folder}/{len(rounds)}")
        step(rows).write.parquet(rounds[-1])
        rows = spark.read.parquet(rounds[-1]).where(again)
        if rows.isEmpty():
            return spark.read.parquet(*rounds).where(emit)


def countdown(values: DataFrame) -> DataFrame:
    """Subtract one from ``start_value`` until the result is 0 or less.

    Input: ``ride_id``, ``start_value``.  Output: ride_id, start_value,
    final_value, steps (the number of subtractions applied).  A row without a
    value is never emitted.
    """
    steps = F.greatest(F.col("start_value"), F.lit(1))
    return (values.filter(F.col("start_value").isNotNull())
            .select("ride_id", "start_value", (F.col("start_value") - steps).cast("int").alias("final_value"),
                    steps.cast("int").alias("steps")))
