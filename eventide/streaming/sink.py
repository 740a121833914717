"""Export of a stream to an external store in fixed-size groups.

Inside ``foreachBatch`` the batch's rows are numbered in one deterministic
order (a skew-safe ordered scan, no single-task step) and cut into groups
of ``threshold`` rows; the last group of a batch holds the remainder.
A group lies whole in one file and is named by its ``group_no``; files hold
many groups, in a folder named by the batch id.  A batch whose folder is already committed
is not delivered again, and a partial attempt is replaced by the same
groups, so a retry or a restart after a crash delivers nothing twice and
loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, ordered_scan
from eventide.sources.output import write_once


def group_rows(batch: DataFrame, threshold: int) -> DataFrame:
    cols = batch.columns
    numbered = ordered_scan(batch, [], [F.col(c) for c in cols],
                            [Scan("count", None, "_idx", inclusive=True)])
    return numbered.withColumn("group_no", F.floor((F.col("_idx") - 1) / threshold).cast("long")) \
        .drop("_idx")


def deliver_in_groups(store_dir: str, threshold: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        grouped = group_rows(batch, threshold)
        write_once(grouped.repartition("group_no").sortWithinPartitions("group_no"),
                   f"{store_dir}/batch_id={batch_id}")
    return run


def run_export(stream: DataFrame, store_dir: str, checkpoint_dir: str, threshold: int = 1000) -> None:
    q = (stream.writeStream.foreachBatch(deliver_in_groups(store_dir, threshold))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(store_dir)
