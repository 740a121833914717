"""Dispatch checks: which free taxi stood nearest to a pickup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.geo import KM_PER_DEGREE
from eventide.operators.dedup import pick_per_key
from eventide.operators.iterate import feed_back
from eventide.operators.scan import Scan, ordered_scan
from eventide.session import work_dir

MINUTE_US = 60 * 1_000_000
# Every search reaches so many times as far as the one before it.
WIDER, SEARCHES = 4, 4


def free_stretches(events: DataFrame, idle_us: int, bounds_from: DataFrame | None = None) -> DataFrame:
    """When and where each taxi stood free: from a drop-off to its next event, ``idle_us`` at most.

    ``events``: taxi_id, ride_id, is_start, at_us, end_lon, end_lat.  Of equal times a START comes last.
    """
    order = [F.col("at_us"), F.col("is_start").cast("int"), F.col("ride_id")]
    followed = ordered_scan(events, ["taxi_id"], order, [Scan("next", "at_us", "next_us")], bounds_from=bounds_from)
    return (followed.where("NOT is_start AND end_lon IS NOT NULL AND end_lat IS NOT NULL")
            .select("taxi_id", F.col("end_lon").alias("taxi_lon"), F.col("end_lat").alias("taxi_lat"),
                    F.col("at_us").alias("from_us"), F.least(F.col("next_us") - 1, F.col("at_us") + idle_us).alias("until_us"))
            .where("from_us <= until_us"))


def _column(lon: Column, row: Column, height: float) -> Column:
    """Number of the grid cell in ``row``, whose cells are as wide as high, in kilometres, at its narrow side."""
    narrow = F.least(*(F.abs(F.cos(F.radians((row + side) * F.lit(height)))) for side in (0, 1)))
    return F.when(narrow < 0.02, F.lit(0).cast("long")).otherwise(F.floor(lon * narrow / height))  # one cell round a pole


def nearest_within(pickups: DataFrame, free: DataFrame, reach_km: float, slot_us: int) -> DataFrame:
    """``pickups`` with the nearest taxi free at their time within ``reach_km`` (``nearest``, else null)."""
    height = reach_km / KM_PER_DEGREE * (1 + 1e-9)
    row = lambda lat: F.floor(F.col(lat) / height)
    slots = F.sequence(F.floor(F.col("from_us") / slot_us), F.floor(F.col("until_us") / slot_us))
    taxis = (free.withColumn("slot", F.explode(slots)).withColumn("row", row("taxi_lat"))
             .withColumn("column", _column(F.col("taxi_lon"), F.col("row"), height)))
    aside = height / F.abs(F.cos(F.radians("lat")))
    columns = F.sequence(*(_column(F.col("lon") + way * aside, F.col("row"), height) for way in (-1, 1)))
    cells = (pickups.drop("nearest", "reach_km").withColumn("slot", F.floor(F.col("at_us") / slot_us))
             .withColumn("row", F.explode_outer(F.sequence(row("lat") - 1, row("lat") + 1)))
             .withColumn("column", F.explode_outer(columns)))
    east, north = F.col("taxi_lon") - F.col("lon"), F.col("taxi_lat") - F.col("lat")
    distance = KM_PER_DEGREE * F.sqrt(north * north + F.pow(east * F.cos(F.radians("lat")), 2))
    near = [cells[c] == taxis[c] for c in ("slot", "row", "column")]
    near += [F.col("at_us").between(F.col("from_us"), F.col("until_us")), distance <= reach_km]
    found = F.when(F.col("taxi_id").isNotNull(), F.struct(distance.alias("distance_km"), "taxi_id"))
    return (cells.join(taxis, near, "left").groupBy("ride_id", "at_us", "lon", "lat")
            .agg(F.min(found).alias("nearest")).withColumn("reach_km", F.lit(reach_km)))


def nearest_free_taxi(rides: DataFrame, within_km: float = 3.0, idle_us: int = 30 * MINUTE_US) -> DataFrame:
    """For each pickup, the nearest taxi within ``within_km`` that had dropped off its last ride at most ``idle_us`` before.

    The search starts close by, and only pickups that found no taxi go round
    again with a wider reach, so a crowded area yields few pairs per pickup.
    """
    point = lambda c: F.when(F.abs(F.col(c)) < float("inf"), F.col(c).cast("double")).alias(c)
    # repeated events: the first to arrive, then the smallest row with unknown values last
    rank = [F.col("arrival_ts"), F.col("event_time")]
    for c in ("start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"):
        rank += [F.col(c).isNull(), F.col(c)]
    at_us = F.unix_micros("event_time").alias("at_us")
    events = pick_per_key(rides, ["ride_id", "is_start"], rank, largest=False).select(
        "taxi_id", "ride_id", "is_start", at_us, *map(point, ("start_lon", "start_lat", "end_lon", "end_lat")))
    folder = work_dir(rides.sparkSession, "free-taxis")
    free_stretches(events, idle_us, bounds_from=rides.select(at_us)).write.parquet(folder)
    free = rides.sparkSession.read.parquet(folder)

    reaches = iter([within_km / WIDER ** n for n in reversed(range(SEARCHES))])
    pickups = events.where("is_start").select(
        "ride_id", "at_us", F.col("start_lon").alias("lon"), F.col("start_lat").alias("lat"),
        F.lit(None).cast("struct<distance_km: double, taxi_id: bigint>").alias("nearest"), F.lit(0.0).alias("reach_km"))
    again = F.col("nearest").isNull() & (F.col("reach_km") < within_km) & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    settled = feed_back(pickups, lambda rows: nearest_within(rows, free, next(reaches), idle_us), again, ~again)
    return settled.select("ride_id", F.timestamp_micros("at_us").alias("pickup_time"),
                          F.col("nearest.taxi_id").alias("free_taxi_id"), "nearest.distance_km")
