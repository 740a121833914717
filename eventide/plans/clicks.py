"""Jobs over page-click messages from a message queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from eventide.operators import clicks as ops
from eventide.operators.rollup import load_day, read_hours
from eventide.plans._sql import DECODED, bucket
from eventide.session import work_dir
from eventide.sources.messages import decode_messages
from eventide.sources.tables import read_table, table_files
from eventide.streaming.clicks import publish_open_windows, read_published, run_page_views
from eventide.streaming.ingest import read_loaded, run_ingest


def _raw(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "click_messages")


def _events(spark, base_dir) -> DataFrame:
    return decode_messages(_raw(spark, base_dir))


def page_hour_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the messages one arrival day after another; return the table of hourly page views."""
    raw, out = _raw(spark, base_dir), work_dir(spark, "page-hours")
    for (day,) in raw.select(F.to_date("broker_ts").alias("day")).distinct().orderBy("day").collect():
        load_day(raw, day, out)
    return read_hours(spark, out)


def click_message_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the messages into a table of typed page-click events, and those that
    do not decode into a quarantine table beside it; return the events."""
    out = work_dir(spark, "click-events")
    run_ingest(spark, table_files(base_dir, "click_messages"), f"{out}/events", f"{out}/quarantine", f"{out}/progress")
    return read_loaded(spark, f"{out}/events")


def page_view_counts(spark, base_dir):
    """Count page views as a stream and publish each window; return what was published."""
    out = work_dir(spark, "page-views")
    run_page_views(spark, table_files(base_dir, "click_messages"), f"{out}/published", f"{out}/quarantine",
                   f"{out}/state", f"{out}/progress")
    publish_open_windows(spark, f"{out}/published", f"{out}/state")
    return read_published(spark, f"{out}/published")


def processing_time_counts(spark, base_dir):
    return ops.processing_time_counts(_events(spark, base_dir))


def sliding_window_agg(spark, base_dir):
    return ops.sliding_window_agg(_events(spark, base_dir))


def top_pages_per_minute(spark, base_dir):
    return ops.top_pages_per_minute(_events(spark, base_dir))


def idle_key_counts(spark, base_dir):
    return ops.idle_key_counts(_events(spark, base_dir))


def click_lateness_report(spark, base_dir):
    return ops.click_lateness_report(_events(spark, base_dir), bounds_from=_raw(spark, base_dir))


def dedup_with_ttl(spark, base_dir):
    return ops.dedup_with_ttl(_raw(spark, base_dir))


def duplicate_message_audit(spark, base_dir):
    return ops.duplicate_message_audit(_raw(spark, base_dir))


def observed_row_count(spark, base_dir, out_dir: str | None = None):
    """Copy every message unchanged to a table and report the number of rows
    the write saw, counted by an observed metric in the same pass."""
    obs = Observation("rows_seen")
    raw = _raw(spark, base_dir).observe(obs, F.count(F.lit(1)).alias("rows_seen"))
    raw.write.parquet(out_dir or work_dir(spark, "messages-copy"))
    seen = obs.get["rows_seen"]
    return spark.createDataFrame([(int(seen),)], "rows_seen bigint")


CLICK_MESSAGE_INGEST_SQL = f"WITH {DECODED} SELECT * FROM events"

PROCESSING_TIME_COUNTS_SQL = f"""WITH {DECODED}
SELECT {bucket('broker_ts', 15_000_000)} AS window_start,
       {bucket('broker_ts', 15_000_000)} + INTERVAL 15 SECOND AS window_end, page,
       count(*) AS view_count FROM events GROUP BY 1, 2, 3"""

SLIDING_WINDOW_AGG_SQL = f"""WITH {DECODED},
w AS (SELECT page, unnest([epoch_us(event_time) // 300000000,
                           epoch_us(event_time) // 300000000 - 1]) AS k FROM events)
SELECT CAST(make_timestamp(k * 300000000) AS TIMESTAMPTZ) AS window_start,
       CAST(make_timestamp(k * 300000000) AS TIMESTAMPTZ) + INTERVAL 10 MINUTE AS window_end, page,
       count(*) AS view_count FROM w GROUP BY 1, 2, 3"""

TOP_PAGES_PER_MINUTE_SQL = f"""WITH {DECODED},
c AS (SELECT {bucket('event_time', 60_000_000)} AS window_start, page, count(*) AS view_count
      FROM events GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start
                                   ORDER BY view_count DESC, encode(page)) AS rank FROM c)
SELECT window_start, CAST(rank AS INT) AS rank, page, view_count FROM r WHERE rank <= 3"""

IDLE_KEY_COUNTS_SQL = f"""WITH {DECODED},
t AS (SELECT page, event_time, count(*) AS n FROM events GROUP BY 1, 2),
s AS (SELECT *, sum(n) OVER (PARTITION BY page ORDER BY event_time) AS view_count,
             lead(event_time) OVER (PARTITION BY page ORDER BY event_time) AS nxt FROM t)
SELECT page, event_time AS last_event_time, event_time + INTERVAL 60 SECOND AS fire_time,
       CAST(view_count AS BIGINT) AS view_count
FROM s WHERE nxt IS NULL OR nxt > event_time + INTERVAL 60 SECOND"""

_LATENESS = f"""WITH {DECODED},
m AS (SELECT *, max(event_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp,
             epoch_us({bucket('event_time', 15_000_000)}) + 15000000 AS e
      FROM events),
c AS (SELECT *, CASE WHEN mp IS NULL OR epoch_us(mp) - 200000 < e THEN 'on_time'
                     WHEN epoch_us(mp) - 200000 < e + 60000000 THEN 'late_accepted'
                     ELSE 'dropped' END AS status FROM m)"""

PAGE_VIEW_COUNTS_SQL = _LATENESS + f"""
SELECT {bucket('event_time', 15_000_000)} AS window_start,
       {bucket('event_time', 15_000_000)} + INTERVAL 15 SECOND AS window_end, page,
       count(*) AS view_count FROM c WHERE status = 'on_time' GROUP BY 1, 2, 3"""

CLICK_LATENESS_REPORT_SQL = _LATENESS + """
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE status = 'dropped') AS dropped FROM c GROUP BY 1"""

DEDUP_WITH_TTL_SQL = """
WITH p AS (SELECT *, lag(broker_ts) OVER (PARTITION BY value
                                          ORDER BY broker_ts, topic_partition, msg_offset) AS prev
           FROM click_messages)
SELECT topic_partition, msg_offset, broker_ts FROM p
WHERE value IS NULL OR octet_length(value) = 0 OR prev IS NULL
   OR epoch_us(broker_ts) - epoch_us(prev) > 3600000000"""

DUPLICATE_MESSAGE_AUDIT_SQL = f"""WITH {DECODED},
k AS (SELECT d.*, row_number() OVER (PARTITION BY value
                                     ORDER BY broker_ts, topic_partition, msg_offset) AS k
      FROM dec d)
SELECT CAST(broker_ts AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE value IS NOT NULL AND octet_length(value) > 0 AND k > 1) AS resent,
       count(*) FILTER (WHERE event_time IS NULL OR page IS NULL) AS bad_values
FROM k GROUP BY 1"""

OBSERVED_ROW_COUNT_SQL = "SELECT count(*) AS rows_seen FROM click_messages"

PAGE_HOUR_ROLLUP_SQL = f"""WITH {DECODED},
v AS (SELECT value, any_value(page) AS page, any_value(event_time) AS t, min(CAST(broker_ts AS DATE)) AS day
      FROM dec WHERE event_time IS NOT NULL AND page IS NOT NULL GROUP BY value)
SELECT page, date_trunc('hour', t) AS hour_start, count(*) AS view_count, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS change_count FROM v GROUP BY 1, 2"""
