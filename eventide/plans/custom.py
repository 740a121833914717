"""Jobs that run user code per key and window, and keyed upsert tables."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventide.functions.money import cents
from eventide.operators.dedup import current_fares
from eventide.operators.upsert import (apply_partitioned_batch, merge_fares,
                                       merge_ride_status, read_partitioned, ride_bucket)
from eventide.operators.user_code import MergeableAggregate, window_aggregate, window_apply
from eventide.plans._sql import CURRENT_FARES
from eventide.plans.fares import HOURLY_TIPS_SQL
from eventide.session import work_dir
from eventide.sources.tables import read_table

HOUR_US = 3600 * 1_000_000


def _tip_rows(spark, base_dir) -> DataFrame:
    fares = current_fares(read_table(spark, base_dir, "taxi_fares"), ["driver_id", "start_time"])
    return fares.select("driver_id", "start_time", cents("tip", 12, null_as_zero=True).alias("tip_cents"))


def hourly_tip_report(key, start, end, rows: pd.DataFrame) -> list[dict]:
    """Example window function: one summary row per driver and hour."""
    total = sum(rows["tip_cents"], Decimal("0.00"))
    return [{"window_end": end, "driver_id": key[0], "total_tips": total, "fare_count": len(rows)}]


def window_apply_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    """User code per driver and hour receiving all the window's fares."""
    return window_apply(_tip_rows(spark, base_dir), ["driver_id"], "start_time", HOUR_US,
                        hourly_tip_report,
                        "window_end timestamp, driver_id bigint, total_tips decimal(14,2), "
                        "fare_count bigint")


class TipTotal(MergeableAggregate):
    """Example mergeable aggregate: exact tip total and fare count."""

    def create(self):
        return (Decimal("0.00"), 0)

    def add(self, acc, rows):
        return (acc[0] + sum(rows["tip_cents"], Decimal("0.00")), acc[1] + len(rows))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return {"total_tips": acc[0], "fare_count": acc[1]}


def window_custom_aggregate_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    out = window_aggregate(_tip_rows(spark, base_dir), ["driver_id"], "start_time", HOUR_US,
                           TipTotal(), "total_tips decimal(14,2), fare_count bigint")
    return out.select("window_end", "driver_id", "total_tips", "fare_count")


def fare_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the fare log to a keyed current-fares table and return it.

    The table is partitioned by ride, which no correction changes, so any
    split of the log into runs gives the same table.
    """
    table = table_dir or work_dir(spark, "current-fares")
    apply_partitioned_batch(spark, table, read_table(spark, base_dir, "taxi_fares"), merge_fares,
                            ride_bucket())
    return read_partitioned(spark, table)


def ride_status_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    table = table_dir or work_dir(spark, "ride-status")
    apply_partitioned_batch(spark, table, read_table(spark, base_dir, "taxi_rides"),
                            merge_ride_status, ride_bucket())
    return read_partitioned(spark, table)


WINDOW_APPLY_TIPS_SQL = HOURLY_TIPS_SQL
WINDOW_CUSTOM_AGGREGATE_TIPS_SQL = HOURLY_TIPS_SQL

FARE_UPSERT_SQL = f"WITH {CURRENT_FARES} SELECT * FROM cur"

RIDE_STATUS_UPSERT_SQL = """
SELECT ride_id, min(taxi_id) AS taxi_id, min(driver_id) AS driver_id,
       min(CASE WHEN is_start THEN event_time END) AS start_time,
       min(CASE WHEN NOT is_start THEN event_time END) AS end_time,
       CASE WHEN bool_or(is_start) AND bool_or(NOT is_start) THEN 'completed'
            WHEN bool_or(is_start) THEN 'open' ELSE 'end_only' END AS status,
       max(arrival_ts) AS last_arrival_ts
FROM taxi_rides GROUP BY ride_id"""
