"""Ad logs joined while they are written.

Impressions meet their feedback and clicks as rows of three streams, whichever
comes first.  They wait until the watermarks of all three streams have passed
their time by the tolerated disorder; only then is an impression known to be
clicked or not, and all that waited for it is forgotten.  Each micro-batch adds its rows to a log of clicked and a log of
unclicked impressions, written once however often the batch is tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.timecols import from_micros
from eventide.operators.ads import FEEDBACK_COLUMNS, IMPRESSION_COLUMNS
from eventide.sources.adlog import LOG_COLUMNS, RESULT_SCHEMA, read_log
from eventide.sources.output import exists, write_once
from eventide.streaming.keyed import ROCKSDB

KEY = ["at", "random_id"]
LOGS = {"clicked": True, "unclicked": False}


def joined_stream(imps: DataFrame, feedback: DataFrame, clicks: DataFrame, disorder: str) -> DataFrame:
    """Impressions with feedback, each once, and whether they were clicked.

    What belongs together is one entry of state, whichever log brings it and
    however often.
    """
    def part(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
        return (rows.dropna(subset=["ts_us", "random_id"]).withColumn("at", from_micros("ts_us"))
                .withWatermark("at", disorder).select(*KEY, F.struct(*columns).alias(name)))

    rows = (part(imps, "shown", IMPRESSION_COLUMNS)
            .unionByName(part(feedback, "feedback", FEEDBACK_COLUMNS), allowMissingColumns=True)
            .unionByName(part(clicks, "click", ["random_id"]), allowMissingColumns=True))
    found = rows.groupBy(*KEY).agg(*(F.max(c).alias(c) for c in ("shown", "feedback", "click")))
    return (found.where("shown IS NOT NULL AND feedback IS NOT NULL")
            .select("shown.*", "feedback.*", F.col("click").isNotNull().alias("clicked")))


def run_ad_log_join(imps: DataFrame, feedback: DataFrame, clicks: DataFrame, out_dir: str, checkpoint_dir: str,
                    disorder: str = "1 hour") -> None:
    """Write both logs below ``out_dir`` as far as the three streams go."""
    imps.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, flag in LOGS.items():
                write_once(batch.where(F.col("clicked") == flag).select(*LOG_COLUMNS), f"{out_dir}/{name}/batch={batch_id}", "csv", header=True)
        finally:
            batch.unpersist()

    (joined_stream(imps, feedback, clicks, disorder).writeStream.foreachBatch(write)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())


def read_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of both logs."""
    logs = []
    for name, flag in LOGS.items():
        path = f"{out_dir}/{name}"
        rows = read_log(spark, path, RESULT_SCHEMA) if exists(spark, path) else spark.createDataFrame([], RESULT_SCHEMA)
        logs.append(rows.select(*LOG_COLUMNS, F.lit(flag).alias("clicked")))
    return logs[0].union(logs[1])
