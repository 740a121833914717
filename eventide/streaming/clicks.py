"""Streaming page-view counts: queue records in, JSON window statistics out.

Each micro-batch decodes its messages once.  Those that do not decode go to a
quarantine table.  The others are counted per page and 15-second window; a
message is late, and left out, when an earlier message was 200 ms or more past
the end of its window (see ``streaming.lateness``).  A window is published by
the batch that closes it, as no later message can count for it; windows still
open are handed from batch to batch, so a batch never reads older history.  Published
records carry the statistics as JSON in a ``value`` column, the shape that a
message-queue sink takes.  Every output is a folder per batch id, written
once, so a restarted job neither loses nor repeats a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import bucket_start
from eventide.operators.clicks import arrival_order
from eventide.sources.messages import EVENT_TIME_PATTERN, decoded_rows, undecoded_rows, with_decoded
from eventide.sources.output import write_once
from eventide.sources.tables import stream_table
from eventide.streaming.lateness import count_on_time, latest_us, read_counts

WINDOW_US, DISORDER_US = 15_000_000, 200_000
# The batch id of windows that were still open when the source ended.
AT_END = -1
OPEN_WINDOWS = "page string, window_start timestamp, window_end timestamp, item_count bigint"


def _records(counts: DataFrame) -> DataFrame:
    """Views per page and window as JSON records {windowStart, windowEnd, page, count}."""
    payload = F.struct(F.date_format("window_start", EVENT_TIME_PATTERN).alias("windowStart"),
                       F.date_format("window_end", EVENT_TIME_PATTERN).alias("windowEnd"),
                       F.col("page"), F.col("item_count").alias("count"))
    return counts.select(F.col("page").alias("key"), F.to_json(payload).alias("value"))


def _open_windows(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Views in the windows that were open after a batch."""
    return spark.read.schema(OPEN_WINDOWS).parquet(f"{state_dir}/open/batch={batch_id}")


def _views(messages: DataFrame) -> DataFrame:
    """Views per page and window, late messages included."""
    start = bucket_start("event_time", WINDOW_US)
    return (messages.groupBy("page", start.alias("window_start")).agg(F.count(F.lit(1)).alias("item_count"))
            .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + WINDOW_US)))


def _add_earlier(views: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Add the views in windows that earlier batches left open; ``views`` has one row per page and window."""
    views = views.select("page", "window_start", "window_end", "item_count")
    if earlier is None:
        return views
    return views.union(earlier).groupBy("page", "window_start", "window_end").agg(F.sum("item_count").alias("item_count"))


def run_page_views(spark: SparkSession, source_dir: str, publish_dir: str, quarantine_dir: str,
                   state_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every message file not yet processed, then stop.

    ``state_dir`` keeps the open windows and the progress after each batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = _open_windows(spark, state_dir, batch_id - 1) if batch_id > 0 else None
        batch = with_decoded(batch).persist()
        try:
            write_once(undecoded_rows(batch), f"{quarantine_dir}/batch={batch_id}")
            messages = decoded_rows(batch)
            count_on_time(messages, batch_id, ["page"], arrival_order(), "event_time",
                          WINDOW_US, state_dir, DISORDER_US)
            now = latest_us(spark, state_dir, batch_id + 1)
            is_open = F.lit(now is None) | (F.unix_micros("window_end") + DISORDER_US > F.lit(now or 0))
            # No message was late for a window that is still open, so its views are all its messages.
            write_once(_add_earlier(_views(messages), earlier).filter(is_open), f"{state_dir}/open/batch={batch_id}")
        finally:
            batch.unpersist()
        views = _add_earlier(read_counts(spark, state_dir, ["page"], WINDOW_US, batch_id), earlier)
        write_once(_records(views.filter(~is_open)), f"{publish_dir}/batch={batch_id}", "json")

    q = (stream_table(spark, source_dir, "click_messages", max_files_per_trigger)
         .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def publish_open_windows(spark: SparkSession, publish_dir: str, state_dir: str) -> None:
    """Publish the windows that are still open; for a source that has ended."""
    last = spark.read.parquet(f"{state_dir}/progress").agg(F.max("batch")).first()[0]
    write_once(_records(_open_windows(spark, state_dir, last)), f"{publish_dir}/batch={AT_END}", "json")


def read_published(spark: SparkSession, publish_dir: str) -> DataFrame:
    """Published statistics decoded back into typed rows."""
    schema = "windowStart string, windowEnd string, page string, count bigint"
    rec = spark.read.schema("key string, value string").json(publish_dir) \
        .select(F.from_json("value", schema).alias("r"))
    return rec.select(F.to_timestamp("r.windowStart", EVENT_TIME_PATTERN).alias("window_start"),
                      F.to_timestamp("r.windowEnd", EVENT_TIME_PATTERN).alias("window_end"),
                      F.col("r.page").alias("page"), F.col("r.count").alias("view_count"))
