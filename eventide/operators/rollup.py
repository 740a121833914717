"""Hourly page views, loaded day by day as messages arrive.

A run reads the messages of one arrival day, leaves out payloads that an
earlier day or the same one has brought, and adds what the day changes in the
table of hours.  A day is written once, so running it again changes nothing.
The table holds one row per page, hour and day that added views to it; reading
it sums them, so a click that comes days late corrects its hour without
rewriting it.

Copies of a payload have the same event time, so the payloads of a day are kept
by event day, and a run looks for earlier copies only among the event days of its
own messages.  A table begun without event days goes on without them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.functions.timecols import floor_time
from eventide.sources.messages import with_decoded
from eventide.sources.output import _fs, exists, is_committed, write_once

PAYLOADS = "payload binary, page string, hour_start timestamp, day date, event_day date"
VIEWS = "page string, hour_start timestamp, view_count long, day date"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _short(digest: Column) -> Column:
    """128 bits of a digest tell payloads apart; each day's run moves them for all earlier payloads."""
    return F.substring(digest, 1, 16)


def _has_event_days(spark: SparkSession, payloads: str) -> bool:
    """Whether payloads are kept by event day: not if an earlier day has files of its own."""
    fs, files = _fs(spark, f"{payloads}/day=*/part-*")
    return not len(fs.globStatus(files) or ())


def _keep_new_payloads(arrived: DataFrame, day: dt.date, payloads: str) -> None:
    """Write the day's payloads that no earlier day has brought."""
    spark, event_day = arrived.sparkSession, F.to_date("hour_start").alias("event_day")
    found = (with_decoded(arrived).where("decoded")
             .select(_short(F.unhex(F.sha2("value", 256))).alias("payload"), "page", floor_time("event_time", "hour").alias("hour_start"))
             .persist())
    try:
        touched = [d for (d,) in found.select(event_day).distinct().collect()]
        earlier = _table(spark, payloads, PAYLOADS).where(
            (F.col("day") < F.lit(day)) & (F.col("event_day").isin(touched) | F.col("event_day").isNull()))
        new = found.dropDuplicates(["payload"]).join(earlier.select(_short(F.col("payload")).alias("payload")), "payload", "left_anti")
        if _has_event_days(spark, payloads):
            # Few files for event days with few clicks, and several for a busy one.
            write_once(new.select("*", event_day).hint("rebalance", F.col("event_day")), f"{payloads}/day={day}", partition_by=["event_day"])
        else:
            write_once(new, f"{payloads}/day={day}")
    finally:
        found.unpersist()


def load_day(messages: DataFrame, day: dt.date, out_dir: str) -> None:
    """Add the messages that arrived on one UTC day to the tables below ``out_dir``; days come in order."""
    spark, begin = messages.sparkSession, dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    arrived = messages.where((F.col("broker_ts") >= begin) & (F.col("broker_ts") < begin + dt.timedelta(days=1)))
    if not is_committed(spark, f"{out_dir}/payloads/day={day}"):
        _keep_new_payloads(arrived, day, f"{out_dir}/payloads")
    new = _table(spark, f"{out_dir}/payloads", PAYLOADS).where(F.col("day") == F.lit(day))
    write_once(new.groupBy("page", "hour_start").agg(F.count("*").alias("view_count")), f"{out_dir}/views/day={day}")


def read_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per page and hour: its views, and the days that added some."""
    return (_table(spark, f"{out_dir}/views", VIEWS).groupBy("page", "hour_start")
            .agg(F.sum("view_count").alias("view_count"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("*").alias("change_count")))
