"""Page-click analytics over decoded messages.

Arrival order of messages is ``(broker_ts, topic_partition, msg_offset)``;
the pair ``(topic_partition, msg_offset)`` identifies a message, so that
order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import floor_time
from eventide.operators.lateness import DROPPED, LATE, ON_TIME, with_lateness
from eventide.operators.scan import Scan, ordered_scan
from eventide.operators.topn import ranked_top_n
from eventide.sources.messages import with_decoded

def arrival_order():
    return [F.col("broker_ts"), F.col("topic_partition"), F.col("msg_offset")]
MS = 1000
SEC = 1_000_000


def _window_counts(events: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (events.groupBy(w.alias("w"), "page").agg(F.count(F.lit(1)).alias("view_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "page", "view_count"))


def page_view_counts(events: DataFrame, size_s: int = 15, disorder_ms: int = 200,
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Views per page and event-time window, leaving out messages whose
    window had closed (``M - disorder >= window end``) when they arrived."""
    c = with_lateness(events, arrival_order(), "event_time", size_s * SEC, disorder_ms * MS, 0,
                      bounds_from=bounds_from)
    kept = c.filter(F.col("status") == ON_TIME)
    return (kept.groupBy("window_start", "window_end", "page")
            .agg(F.count(F.lit(1)).alias("view_count")))


def click_lateness_report(events: DataFrame, size_s: int = 15, disorder_ms: int = 200,
                          allowed_s: int = 60, bounds_from: DataFrame | None = None) -> DataFrame:
    c = with_lateness(events, arrival_order(), "event_time", size_s * SEC, disorder_ms * MS,
                      allowed_s * SEC, bounds_from=bounds_from)
    st = F.col("status")
    return (c.groupBy(floor_time("event_time", "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(st == ON_TIME, 1)).alias("on_time"),
                 F.count(F.when(st == LATE, 1)).alias("late_accepted"),
                 F.count(F.when(st == DROPPED, 1)).alias("dropped")))


def processing_time_counts(events: DataFrame, size: str = "15 seconds") -> DataFrame:
    return _window_counts(events, "broker_ts", size)


def sliding_window_agg(events: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    return _window_counts(events, "event_time", size, slide)


def top_pages_per_minute(events: DataFrame, k: int = 3) -> DataFrame:
    counts = _window_counts(events, "event_time", "1 minute")
    top = ranked_top_n(counts, ["window_start"], [F.col("view_count").desc(), F.col("page")], k)
    return top.select("window_start", F.col("rank").cast("int"), "page", "view_count")


def idle_key_counts(events: DataFrame, timeout_s: int = 60) -> DataFrame:
    """Each time a page stays quiet for the timeout after a view, its
    cumulative view count at that moment."""
    per_time = events.groupBy("page", "event_time").agg(F.count(F.lit(1)).alias("n"))
    s = ordered_scan(per_time, ["page"], [F.col("event_time")],
                     [Scan("sum", "n", "view_count", inclusive=True),
                      Scan("next", "event_time", "_next")], bounds_from=events)
    fire = F.col("event_time") + F.expr(f"INTERVAL {timeout_s} SECONDS")
    return (s.filter(F.col("_next").isNull() | (F.col("_next") > fire))
            .select("page", F.col("event_time").alias("last_event_time"), fire.alias("fire_time"),
                    F.col("view_count").cast("long")))


def _has_payload(raw: DataFrame):
    return F.col("value").isNotNull() & (F.length("value") > 0)


def dedup_with_ttl(raw: DataFrame, ttl_s: int = 3600) -> DataFrame:
    """Keep a message unless the same payload arrived within the TTL before it
    (every arrival, kept or not, refreshes the TTL)."""
    s = ordered_scan(raw.select("topic_partition", "msg_offset", "broker_ts", "value"),
                     ["value"], arrival_order(), [Scan("prev", "broker_ts", "_prev")])
    gap = F.unix_micros("broker_ts") - F.unix_micros("_prev")
    keep = (~_has_payload(s)) | F.col("_prev").isNull() | (gap > ttl_s * SEC)
    return s.filter(keep).select("topic_partition", "msg_offset", "broker_ts")


def duplicate_message_audit(raw: DataFrame) -> DataFrame:
    """Messages, re-sent ones and undecodable ones per day of arrival: all of a
    payload but its first arrival are re-sent."""
    day = F.to_date("broker_ts").alias("day")
    days = with_decoded(raw).groupBy(day).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(_has_payload(raw)).alias("_sent"),
        F.count_if(~F.col("decoded")).alias("bad_values"))
    firsts = (raw.filter(_has_payload(raw)).groupBy("value").agg(F.min("broker_ts").alias("broker_ts"))
              .groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_firsts")))
    resent = F.col("_sent") - F.coalesce("_firsts", F.lit(0))
    return (days.join(firsts, F.col("day").eqNullSafe(F.col("_day")), "left")
            .select("day", "messages", resent.alias("resent"), "bad_values"))
