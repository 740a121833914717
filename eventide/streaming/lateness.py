"""Exact late-data handling in a stream, row by row.

Spark's watermark judges lateness once per micro-batch.  This job judges
every row the way the stored-log jobs do: a row is late when the largest
event time among all rows that arrived before it has reached the end of
its window.  Inside ``foreachBatch`` the progress made by earlier batches
is read from a small table holding one maximum per batch id (only ids
below the current one, so a retry sees the same value), and the progress
within the batch comes from an ordered scan in arrival order.

Outputs, each in a folder named by the batch id and written once:
per-window partial counts of the kept rows, the late rows (the
side output), on request the kept rows, and the batch's maximum event time.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import bucket_start
from eventide.operators.scan import Scan, ordered_scan
from eventide.sources.output import exists, write_once


def latest_us(spark: SparkSession, out_dir: str, before: int) -> int | None:
    """The largest event time, in microseconds, among rows of batches below ``before``."""
    if not exists(spark, f"{out_dir}/progress"):
        return None  # no earlier batch has finished
    p = spark.read.parquet(f"{out_dir}/progress")
    return p.filter(F.col("batch") < before).agg(F.max(F.unix_micros("max_time"))).first()[0]


def count_on_time(batch: DataFrame, batch_id: int, keys: Sequence[str], order: Sequence[Column],
                  time_col: str, window_us: int, out_dir: str, allowed_us: int = 0, keep_rows: bool = False) -> None:
    """Split one batch into window counts and late rows, and record its progress."""
    prior = latest_us(batch.sparkSession, out_dir, batch_id)
    staged = batch.withColumn("window_start", bucket_start(time_col, window_us))
    scanned = ordered_scan(staged, [], order, [Scan("max", time_col, "_m")])
    m = F.greatest(F.unix_micros("_m"), F.lit(prior).cast("long"))
    end_us = F.unix_micros("window_start") + F.lit(window_us + allowed_us)
    classified = scanned.withColumn("_late", F.coalesce(m >= end_us, F.lit(False))).persist()
    try:
        write_once(classified.filter(~F.col("_late"))
                   .groupBy(*keys, "window_start").agg(F.count(F.lit(1)).alias("item_count")),
                   f"{out_dir}/counts/batch={batch_id}")
        write_once(classified.filter(F.col("_late")).drop("_late", "_m"),
                   f"{out_dir}/late/batch={batch_id}")
        if keep_rows:
            write_once(classified.filter(~F.col("_late")).drop("_late", "_m"), f"{out_dir}/on_time/batch={batch_id}")
        # progress last: a batch counts as done for later batches once it is here
        write_once(batch.agg(F.max(time_col).alias("max_time")),
                   f"{out_dir}/progress/batch={batch_id}")
    finally:
        classified.unpersist()


def run_side_output(stream: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    time_col: str, window_us: int, out_dir: str, checkpoint_dir: str,
                    allowed_us: int = 0, keep_rows: bool = False) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        count_on_time(batch, batch_id, list(keys), order, time_col, window_us, out_dir, allowed_us, keep_rows)

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_counts(spark: SparkSession, out_dir: str, keys: Sequence[str], window_us: int,
                batch_id: int | None = None) -> DataFrame:
    """Kept rows per window, of all batches or of one; ``keys`` are those they were counted by."""
    c = spark.read.option("basePath", f"{out_dir}/counts").parquet(f"{out_dir}/counts" + ("" if batch_id is None else f"/batch={batch_id}"))
    if batch_id is None:  # one batch has a single row per window
        c = c.groupBy(*keys, "window_start").agg(F.sum("item_count").alias("item_count"))
    return (c.select(*keys, "window_start", "item_count")
            .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + window_us)))


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late").drop("batch")


def read_judged(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late and kept rows together, told apart by ``late``; needs ``keep_rows``."""
    kept = spark.read.parquet(f"{out_dir}/on_time").drop("batch").withColumn("late", F.lit(False))
    return kept.unionByName(read_late(spark, out_dir).withColumn("late", F.lit(True)))
