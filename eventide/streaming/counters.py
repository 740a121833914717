"""Named counters of a running stream.

The messages of a batch are counted while they are written, by an observed
metric, so nothing is read twice.  Each batch publishes its counts under its own
id: they can be read while the stream runs, a batch that is tried again counts
once, and the totals go on after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from eventide.sources.messages import with_decoded
from eventide.sources.output import exists, write_once

COUNTERS = {"num-lines": "true", "num-decoded": "decoded", "num-rejected": "NOT decoded"}


def run_counted_load(messages: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Load click messages, decoded or not, into ``messages`` below ``out_dir`` and count them."""
    spark = messages.sparkSession
    counts = [F.count_if(F.expr(rule)).alias(name) for name, rule in COUNTERS.items()]

    def load(batch: DataFrame, batch_id: int) -> None:
        seen, path = Observation("counters"), f"{out_dir}/messages/batch={batch_id}"
        if write_once(with_decoded(batch).observe(seen, *counts), path):
            found = seen.get
        else:  # an earlier attempt stopped behind its rows
            found = spark.read.parquet(path).agg(*counts).first().asDict()
        write_once(spark.createDataFrame(list(found.items()), "counter string, n long"), f"{out_dir}/counters/batch={batch_id}")

    (messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def read_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The total of each counter so far."""
    names = spark.createDataFrame([(name,) for name in COUNTERS], "counter string")
    path = f"{out_dir}/counters"
    counted = spark.read.parquet(path) if exists(spark, path) else names.withColumn("n", F.lit(0))
    return names.join(counted, "counter", "left").groupBy("counter").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"))
