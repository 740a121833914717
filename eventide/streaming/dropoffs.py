"""Fares joined live with their taxi's latest drop-off.

Drop-offs and fares are two streams of which either may run ahead.  Each taxi
keeps its waiting fares and recent drop-offs in state; a timer releases a fare once
the time of both streams has passed its start, when no earlier drop-off can
come any more.  The outcome is that of a batch join, however files are cut.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eventide.functions.timecols import minutes_between
from eventide.operators.dedup import pick_per_key
from eventide.sources.output import exists
from eventide.sources.tables import stream_table
from eventide.streaming.keyed import run_keyed_process

POINT = ["start_lon", "start_lat", "end_lon", "end_lat"]
FARE = "t_us long, ride_id long, arrival_us long, driver_id long, tip float"
DROPOFF = "t_us long, ride_id long, arrival_us long, " + ", ".join(f"{c} float" for c in POINT)
ENRICHED = ("taxi_id long, start_us long, ride_id long, arrival_us long, driver_id long, tip float, "
            "prev_ride_id long, prev_us long, prev_end_lon float, prev_end_lat float")


def _later(dropoff: tuple) -> tuple:
    """Sort key: the latest drop-off last; of one ride's equal times the first to arrive."""
    t_us, ride_id, arrival_us, *point = dropoff
    return t_us, ride_id, -arrival_us, *((v is not None, -(v or 0.0)) for v in point)


class LatestDropoff(StatefulProcessor):
    """Per taxi: emit each fare with the latest drop-off of another ride at or before its start.

    Of the drop-offs that the watermark has passed, only the latest of two
    different rides can still be needed, as a fare skips its own ride; the others are forgotten.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.fares = handle.getListState("fares", FARE)
        self.dropoffs = handle.getListState("dropoffs", DROPOFF)
        self.timer = handle.getValueState("timer", "at_ms long")

    def _wake_at(self, at_ms: int) -> None:
        """Keep one timer per taxi, the earliest asked for."""
        old = self.timer.get()
        if old is None or at_ms < old[0]:
            if old is not None:
                self.handle.deleteTimer(old[0])
            self.handle.registerTimer(at_ms)
            self.timer.update((at_ms,))

    def handleInputRows(self, key, rows, timerValues):
        fares, dropoffs = [], []
        for r in rows:
            if r.is_fare:
                fares.append((r.t_us, r.ride_id, r.arrival_us, r.driver_id, r.tip))
            else:
                dropoffs.append((r.t_us, r.ride_id, r.arrival_us, *(r[c] for c in POINT)))
        if fares:
            self.fares.appendList(fares)
        if dropoffs:
            self.dropoffs.appendList(dropoffs)
        self._wake_at(min(r[0] for r in fares + dropoffs) // 1000 + 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        self.timer.clear()
        dropoffs = sorted((tuple(r) for r in self.dropoffs.get()), key=_later)
        times = [d[0] for d in dropoffs]
        waiting = []
        for fare in (tuple(r) for r in self.fares.get()):
            if fare[0] >= passed:
                waiting.append(fare)
                continue
            i = bisect_right(times, fare[0]) - 1
            while i >= 0 and dropoffs[i][1] == fare[1]:
                i -= 1
            t_us, ride_id, _, _, _, lon, lat = dropoffs[i] if i >= 0 else [None] * 7
            yield Row(taxi_id=key[0], start_us=fare[0], ride_id=fare[1], arrival_us=fare[2], driver_id=fare[3],
                      tip=fare[4], prev_ride_id=ride_id, prev_us=t_us, prev_end_lon=lon, prev_end_lat=lat)
        ahead = bisect_right(times, passed - 1)
        needed = dropoffs[ahead:]
        latest = dropoffs[ahead - 1] if ahead else None
        other = next((d for d in reversed(dropoffs[:ahead]) if d[1] != latest[1]), None)
        for state, rows in ((self.fares, waiting), (self.dropoffs, [d for d in (other, latest) if d] + needed)):
            state.clear()
            if rows:
                state.put(rows)
        if waiting or needed:
            self._wake_at(min(r[0] for r in waiting + needed) // 1000 + 1)

    def close(self) -> None:
        pass


def run_last_dropoffs(spark: SparkSession, fares_dir: str, rides_dir: str, target_dir: str, checkpoint_dir: str,
                      disorder: str = "4 days", max_files_per_trigger: int | None = None) -> None:
    """Add the fares that can be settled to the table at ``target_dir``, then stop.

    Rows may come up to ``disorder`` behind newer ones of their own stream.
    """
    def side(rows: DataFrame, time_col: str, is_fare: bool, columns: list) -> DataFrame:
        return (rows.select("taxi_id", F.col(time_col).alias("at"), F.lit(is_fare).alias("is_fare"), F.unix_micros(time_col).alias("t_us"),
                            "ride_id", F.unix_micros("arrival_ts").alias("arrival_us"), *columns)
                .withWatermark("at", disorder))

    none = lambda *names: [F.lit(None).cast("float").alias(n) for n in names]
    fares = side(stream_table(spark, fares_dir, "taxi_fares", max_files_per_trigger), "start_time", True,
                 ["driver_id", "tip", *none(*POINT)])
    ends = side(stream_table(spark, rides_dir, "taxi_rides", max_files_per_trigger).where("NOT is_start"), "event_time", False,
                ["driver_id", *none("tip"), *POINT])
    settled = run_keyed_process(fares.union(ends), "taxi_id", LatestDropoff(), ENRICHED, rows=True)
    (settled.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def read_last_dropoffs(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per ride from its current fare, with the previous drop-off of its taxi."""
    rows = spark.read.schema(ENRICHED).parquet(target_dir) if exists(spark, target_dir) else spark.createDataFrame([], ENRICHED)
    order = [-F.col("arrival_us"), F.col("tip").isNull(), -F.col("tip"), F.col("taxi_id"), F.col("driver_id"), F.col("start_us")]
    current = pick_per_key(rows, ["ride_id"], order, largest=False)
    start, end = F.timestamp_micros("start_us"), F.timestamp_micros("prev_us")
    return current.select("ride_id", "taxi_id", start.alias("start_time"), "prev_ride_id", end.alias("prev_end_time"),
                          "prev_end_lon", "prev_end_lat", minutes_between(start, end).alias("idle_minutes"))
