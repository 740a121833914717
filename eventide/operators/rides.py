"""Ride-event analytics: area filters, grid counts, alerts, ordering.

A ride produces a START and an END event; events can repeat, arrive late
or out of order, and an END may come without a START.  These functions
normalise that mess with aggregates (one row per ride or per event key)
before they count or join anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.timecols import floor_time, micros_between, minutes_between
from eventide.operators.dedup import current_fares, first_arrival, pick_per_key
from eventide.operators.scan import Scan, ordered_scan

RIDE_COLUMNS = ["ride_id", "is_start", "event_time", "start_lon", "start_lat", "end_lon",
                "end_lat", "passenger_cnt", "taxi_id", "driver_id", "arrival_ts"]


def starts(rides: DataFrame) -> DataFrame:
    """START rows only (filter before any shuffle)."""
    return rides.filter(F.col("is_start"))


def one_start_per_ride(rides: DataFrame, columns=None) -> DataFrame:
    """The earliest-arriving START row of each ride (only ``columns`` if given)."""
    return first_arrival(starts(rides), ["ride_id"], columns=columns)


def first_per_event(rides: DataFrame) -> DataFrame:
    """One row per (ride_id, is_start): the earliest arrival, columns unchanged."""
    return first_arrival(rides, ["ride_id", "is_start"])


AREA_COLUMNS = ["event_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id"]


def rides_in_area(rides: DataFrame) -> DataFrame:
    """Rides whose start and end points both lie in the city box."""
    s = one_start_per_ride(rides, AREA_COLUMNS)
    return (s.filter(geo.in_area("start_lon", "start_lat") & geo.in_area("end_lon", "end_lat"))
            .select("ride_id", "taxi_id", F.col("event_time").alias("start_time"),
                    "start_lon", "start_lat", "end_lon", "end_lat"))


def _in_area_starts(rides: DataFrame) -> DataFrame:
    s = one_start_per_ride(rides, AREA_COLUMNS)
    return s.filter(geo.in_area("start_lon", "start_lat") & geo.in_area("end_lon", "end_lat"))


def grid_cell_density(rides: DataFrame) -> DataFrame:
    s = (_in_area_starts(rides)
         .withColumn("x", geo.grid_x("start_lon")).withColumn("y", geo.grid_y("start_lat")))
    return (s.groupBy("x", "y").agg(F.count(F.lit(1)).alias("ride_count"))
            .select(geo.cell_id(F.col("x"), F.col("y")).alias("cell_id"), "ride_count",
                    geo.cell_center_lon(F.col("x")).alias("center_lon"),
                    geo.cell_center_lat(F.col("y")).alias("center_lat")))


def pickup_cell_hourly(rides: DataFrame) -> DataFrame:
    s = _in_area_starts(rides)
    cell = geo.cell_id(geo.grid_x("start_lon"), geo.grid_y("start_lat"))
    return (s.groupBy(cell.alias("cell_id"), floor_time("event_time", "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("ride_count"),
                 F.coalesce(F.sum(F.col("passenger_cnt").cast("long")), F.lit(0)).alias("passenger_sum")))


def route_cells(x1, y1, x2, y2) -> "F.Column":
    """Cells whose open square meets the straight segment between the centres
    of cells (x1, y1) and (x2, y2), as an array of (x, y) structs.

    Column by column the segment covers an interval of rows; bounds are
    computed in integers scaled by 2 * dx, so that a path through a grid
    corner touches no extra cell.
    """
    dx = x2 - x1
    dy = y2 - y1
    xs = F.sequence(F.least(x1, x2), F.greatest(x1, x2))

    def rows_for(x):
        lo_u = F.greatest(2 * x, 2 * F.least(x1, x2) + 1)          # doubled u bounds
        hi_u = F.least(2 * x + 2, 2 * F.greatest(x1, x2) + 1)
        sign = F.when(dx > 0, F.lit(1)).otherwise(F.lit(-1))
        denom = 2 * dx * sign                                       # 2|dx|
        n_lo = (2 * dx * y1 + dx + (lo_u - 2 * x1 - 1) * dy) * sign  # v * 2|dx|
        n_hi = (2 * dx * y1 + dx + (hi_u - 2 * x1 - 1) * dy) * sign
        va = F.least(n_lo, n_hi)
        vb = F.greatest(n_lo, n_hi)
        y_lo = F.floor(va / denom).cast("int")
        y_hi = (F.ceil(vb / denom) - 1).cast("int")
        return F.transform(F.sequence(y_lo, y_hi), lambda y: F.struct(x.alias("x"), y.alias("y")))

    vertical = F.transform(F.sequence(F.least(y1, y2), F.greatest(y1, y2)),
                           lambda y: F.struct(x1.alias("x"), y.alias("y")))
    sloped = F.flatten(F.transform(xs, rows_for))
    return F.when(dx == 0, vertical).otherwise(sloped)


def route_cell_traffic(rides: DataFrame) -> DataFrame:
    s = (_in_area_starts(rides)
         .select(geo.grid_x("start_lon").alias("x1"), geo.grid_y("start_lat").alias("y1"),
                 geo.grid_x("end_lon").alias("x2"), geo.grid_y("end_lat").alias("y2"))
         .groupBy("x1", "y1", "x2", "y2").agg(F.count(F.lit(1)).alias("n")))  # one route for all its rides
    cells = s.select("n", F.explode(route_cells(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")))
                     .alias("c"))
    return (cells.groupBy(geo.cell_id(F.col("c.x"), F.col("c.y")).alias("cell_id"))
            .agg(F.sum("n").alias("ride_count")))


def rides_near_point(rides: DataFrame, plon: float = -73.9855, plat: float = 40.758,
                     radius_km: float = 1.0) -> DataFrame:
    ev = first_per_event(rides)
    lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    d = geo.distance_km(lon, lat, plon, plat)
    return (ev.select("ride_id", "is_start", "event_time", d.alias("distance_km"))
            .filter(F.col("distance_km") <= radius_km))


def ride_direction_histogram(rides: DataFrame) -> DataFrame:
    s = _in_area_starts(rides).filter(
        ~((F.col("start_lon") == F.col("end_lon")) & (F.col("start_lat") == F.col("end_lat"))))
    h = geo.heading_deg("start_lon", "start_lat", "end_lon", "end_lat")
    sector = F.least(F.floor(h / 45), F.lit(7)).cast("int")
    return (s.groupBy(sector.alias("sector")).agg(F.count(F.lit(1)).alias("ride_count"))
            .select("sector", (F.col("sector") * 45).cast("int").alias("sector_start_deg"),
                    "ride_count"))


def taxi_ride_counts(rides: DataFrame, size_s: int = 20) -> DataFrame:
    s = one_start_per_ride(rides, ["taxi_id", "event_time"])
    w = F.window("event_time", f"{size_s} seconds")
    return (s.groupBy("taxi_id", w.alias("w")).agg(F.count(F.lit(1)).alias("ride_count"))
            .select("taxi_id", F.col("w.end").alias("window_end"), "ride_count"))


def offset_tumbling_window(rides: DataFrame) -> DataFrame:
    s = one_start_per_ride(rides, ["event_time", "passenger_cnt"])
    w = F.window("event_time", "1 hour", startTime="15 minutes")
    return (s.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("ride_count"),
                 F.sum(F.col("passenger_cnt").cast("long")).alias("passenger_sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "ride_count", "passenger_sum"))


def ride_times(rides: DataFrame) -> DataFrame:
    """One row per ride: start and end event times, ids, START/END presence."""
    return rides.groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start"), F.col("event_time"))).alias("start_time"),
        F.max(F.when(~F.col("is_start"), F.col("event_time"))).alias("end_time"),
        F.max(F.col("is_start").cast("int")).alias("has_start"),
        F.min(F.col("is_start").cast("int")).alias("has_end_inv"),
    ).withColumn("has_end", F.col("has_end_inv") == 0).drop("has_end_inv")


def long_ride_alerts(rides: DataFrame, limit_us: int = 2 * 3600 * 1_000_000) -> DataFrame:
    """Rides with a START and either no END or an END more than the limit later."""
    t = ride_times(rides).filter(F.col("has_start") == 1)
    too_long = micros_between(F.col("end_time"), F.col("start_time")) > limit_us
    return (t.filter(F.col("end_time").isNull() | too_long)
            .select("ride_id", "start_time", "end_time"))


def completed_durations(rides: DataFrame) -> DataFrame:
    t = ride_times(rides).filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                                 & (F.col("end_time") > F.col("start_time")))
    return t.withColumn("minutes", minutes_between(F.col("end_time"), F.col("start_time")))


def ride_duration_by_hour(rides: DataFrame) -> DataFrame:
    d = completed_durations(rides)
    return (d.groupBy(floor_time("start_time", "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("ride_count"), F.avg("minutes").alias("mean_minutes"),
                 F.max("minutes").alias("max_minutes")))


def approx_duration_quantiles(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup day, approximate p50/p90/p99 of durations (rank error 1/accuracy)."""
    d = completed_durations(rides)
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy(F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("ride_count"), q.alias("q"))
            .select("day", "ride_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def ride_status(rides: DataFrame) -> DataFrame:
    """One row per ride merged from its events: times, status, last arrival."""
    agg = rides.groupBy("ride_id").agg(
        F.min("taxi_id").alias("taxi_id"),
        F.min("driver_id").alias("driver_id"),
        F.min(F.when(F.col("is_start"), F.col("event_time"))).alias("start_time"),
        F.min(F.when(~F.col("is_start"), F.col("event_time"))).alias("end_time"),
        F.max(F.col("is_start").cast("int")).alias("_s"),
        F.max((~F.col("is_start")).cast("int")).alias("_e"),
        F.max("arrival_ts").alias("last_arrival_ts"))
    status = (F.when((F.col("_s") == 1) & (F.col("_e") == 1), "completed")
              .when(F.col("_s") == 1, "open").otherwise("end_only"))
    return agg.select("ride_id", "taxi_id", "driver_id", "start_time", "end_time",
                      status.alias("status"), "last_arrival_ts")


def ride_fare_reconciliation(rides: DataFrame, fares: DataFrame) -> DataFrame:
    started = (starts(rides).groupBy("ride_id")
               .agg(F.min("driver_id").alias("ride_driver")).withColumn("_started", F.lit(True)))
    fared = (pick_per_key(fares.select("ride_id", "driver_id", "arrival_ts"), ["ride_id"],
                          [F.col("arrival_ts"), F.col("driver_id")])
             .select("ride_id", F.col("driver_id").alias("fare_driver"), F.lit(True).alias("_fared")))
    j = started.join(fared, "ride_id", "full_outer")
    issue = F.when(F.col("_fared").isNull(), "no_fare").otherwise("no_ride")
    return (j.filter(F.col("_started").isNull() | F.col("_fared").isNull())
            .select("ride_id", issue.alias("issue"),
                    F.coalesce("ride_driver", "fare_driver").alias("driver_id")))


def ride_fare_enrichment(rides: DataFrame, fares: DataFrame) -> DataFrame:
    s = one_start_per_ride(rides).select(
        "ride_id", "taxi_id", "driver_id", F.col("event_time").alias("start_time"),
        "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt")
    f = current_fares(fares, ["payment_type", "tolls", "total_fare"]).select(
        "ride_id", "payment_type", "tip", "tolls", "total_fare")
    return s.join(f, "ride_id", "inner")


def event_time_order(rides: DataFrame) -> DataFrame:
    ev = first_per_event(rides)
    numbered = ordered_scan(ev, ["taxi_id"],
                            [F.col("event_time"), (~F.col("is_start")).cast("int"), F.col("ride_id")],
                            [Scan("count", None, "seq", inclusive=True)], bounds_from=rides)
    return numbered.select("taxi_id", F.col("seq").cast("long").alias("seq"), "ride_id",
                           "is_start", "event_time")


def merge_streams(rides: DataFrame, fares: DataFrame) -> DataFrame:
    r = rides.select(F.when(F.col("is_start"), "ride_start").otherwise("ride_end").alias("source"),
                     "ride_id", "taxi_id", "driver_id", "event_time", "arrival_ts",
                     F.lit(None).cast("float").alias("amount"))
    f = fares.select(F.lit("fare").alias("source"), "ride_id", "taxi_id", "driver_id",
                     F.col("start_time").alias("event_time"), "arrival_ts",
                     F.col("total_fare").alias("amount"))
    return r.unionByName(f)


def ingest_lag_audit(rides: DataFrame, lag_s: int = 5) -> DataFrame:
    lag_us = micros_between(F.col("arrival_ts"), F.col("event_time"))
    return (rides.groupBy(floor_time("event_time", "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count(F.when(lag_us > lag_s * 1_000_000, 1)).alias("lagging_count"),
                 (F.max(lag_us) / 1_000_000.0).alias("max_lag_seconds")))


def session_window_agg(rides: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per taxi, sessions of START times separated by more than the gap."""
    s = one_start_per_ride(rides, ["taxi_id", "event_time"]).select("taxi_id", "ride_id", "event_time")
    numbered = with_sessions(s, "taxi_id", "event_time", [F.col("ride_id")], gap_minutes,
                             bounds_from=rides)
    return (numbered.groupBy("taxi_id", "session_no")
            .agg(F.min("event_time").alias("session_start"),
                 (F.max("event_time") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                 F.count(F.lit(1)).alias("ride_count"))
            .drop("session_no"))


def with_sessions(df: DataFrame, key: str, time_col: str, tie_break, gap_minutes: int | Column,
                  bounds_from: DataFrame | None = None) -> DataFrame:
    """Number activity sessions per key.  Each row keeps its session open for
    ``gap_minutes`` (a column lets the gap differ by row); a later row starts a
    new one."""
    gap = gap_minutes if isinstance(gap_minutes, Column) else F.lit(gap_minutes)
    until = F.unix_micros(time_col) + (gap * F.lit(60_000_000).cast("long")).cast("long")
    return sessions_open_until(df, key, time_col, tie_break, until, bounds_from)


def sessions_open_until(df: DataFrame, key: str, time_col: str, tie_break, until: Column,
                        bounds_from: DataFrame | None = None) -> DataFrame:
    """Number sessions per key where each row keeps its session open up to and
    including ``until`` (microseconds).  Two skew-safe ordered scans: how long
    earlier rows keep a session open, then the running count of session starts."""
    order = [F.col(time_col)] + list(tie_break)
    earlier = ordered_scan(df, [key], order, [Scan("max", until, "_until")], bounds_from=bounds_from)
    flagged = earlier.withColumn(
        "_new", (F.col("_until").isNull() | (F.unix_micros(time_col) > F.col("_until"))).cast("int"))
    return (ordered_scan(flagged, [key], order, [Scan("sum", "_new", "session_no", inclusive=True)],
                         bounds_from=df if bounds_from is None else bounds_from)
            .drop("_until", "_new"))


def ride_event_problems(rides: DataFrame) -> DataFrame:
    """One row per broken rule per ride event: ride_id, is_start, arrival_ts, reason."""
    coords = ["start_lon", "start_lat", "end_lon", "end_lat"]
    null_point = F.greatest(*[F.col(c).isNull() for c in coords])
    zero_point = F.coalesce(((F.col("start_lon") == 0) & (F.col("start_lat") == 0))
                            | ((F.col("end_lon") == 0) & (F.col("end_lat") == 0)), F.lit(False))
    no_pass = F.col("passenger_cnt").isNull() | (F.col("passenger_cnt") == 0)
    latest_start = (starts(rides).groupBy("ride_id")
                    .agg(F.max("event_time").alias("_latest_start")))
    ends = rides.filter(~F.col("is_start")).join(latest_start, "ride_id", "left")
    end_before = (ends.filter(F.col("event_time") < F.col("_latest_start"))
                  .select("ride_id", "is_start", "arrival_ts", F.lit("end_before_start").alias("reason")))
    row_rules = rides.select(
        "ride_id", "is_start", "arrival_ts",
        F.explode(F.array_compact(F.array(
            F.when(null_point, F.lit("null_point")),
            F.when(zero_point, F.lit("zero_point")),
            F.when(no_pass, F.lit("no_passengers"))))).alias("reason"))
    # Repeats: every row of an event key except its first arrival.  Count
    # copies per arrival time first (partial aggregation), then expand.
    per_arrival = rides.groupBy("ride_id", "is_start", "arrival_ts").agg(F.count(F.lit(1)).alias("n"))
    firsts = per_arrival.groupBy("ride_id", "is_start").agg(F.min("arrival_ts").alias("_first"))
    repeats = (per_arrival.join(firsts, ["ride_id", "is_start"])
               .withColumn("k", F.when(F.col("arrival_ts") == F.col("_first"), F.col("n") - 1)
                           .otherwise(F.col("n")))
               .filter(F.col("k") > 0)
               .select("ride_id", "is_start", "arrival_ts",
                       F.explode(F.array_repeat(F.lit("repeat"), F.col("k").cast("int"))).alias("reason")))
    return row_rules.unionByName(end_before).unionByName(repeats)


def passenger_countdown(rides: DataFrame) -> DataFrame:
    """Input of the countdown job: one START per ride with a passenger count."""
    return (one_start_per_ride(rides, ["passenger_cnt"]).filter(F.col("passenger_cnt").isNotNull())
            .select("ride_id", F.col("passenger_cnt").cast("int").alias("start_value")))


def write_validated(rides: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Write rows that break no rule to ``clean_dir`` and every broken rule,
    with its reason, to ``quarantine_dir``."""
    problems = ride_event_problems(rides)
    keys = ["ride_id", "is_start", "arrival_ts"]
    bad = problems.filter(F.col("reason") != "repeat").select(*keys).distinct()
    # a repeat is judged per copy: the first arrival of an event key stays clean
    per_copy = rides.withColumn("_copy", F.lit(1))
    clean = per_copy.join(bad, keys, "left_anti")
    repeats = problems.filter(F.col("reason") == "repeat").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_repeats"))
    counted = (clean.groupBy(*clean.columns[:-1]).agg(F.count(F.lit(1)).alias("_n"))
               .join(repeats, keys, "left")
               .withColumn("_keep", F.col("_n") - F.coalesce(F.col("_repeats"), F.lit(0)))
               .filter(F.col("_keep") > 0))
    out = counted.select(*RIDE_COLUMNS, F.explode(F.array_repeat(F.lit(1), F.col("_keep").cast("int")))
                         .alias("_x")).drop("_x")
    out.write.parquet(clean_dir)
    problems.write.parquet(quarantine_dir)


def fleet_peak_load(rides: DataFrame) -> DataFrame:
    """For each hour with a ride under way, the most at one instant, and when that was first so.

    A ride is under way from its START until just before its END.  The changes
    of each instant are summed first, and hours without any change carry the
    load of the hour before.
    """
    events = first_arrival(rides, ["ride_id", "is_start"], columns=["ride_id", "is_start", "event_time"])
    spans = (events.groupBy("ride_id").agg(F.max(F.when(F.col("is_start"), F.col("event_time"))).alias("begin"),
                                           F.max(F.when(~F.col("is_start"), F.col("event_time"))).alias("end"))
             .where(F.col("begin") < F.col("end")))
    changes = spans.select(F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
                                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    hours = spans.select(F.explode(F.sequence(floor_time("begin", "hour"), F.col("end"), F.expr("INTERVAL 1 HOUR"))).alias("at")).distinct()
    moments = changes.union(hours.withColumn("change", F.lit(0))).groupBy("at").agg(F.sum("change").alias("change"))
    load = ordered_scan(moments, [], ["at"], [Scan("sum", "change", "riding", inclusive=True)],
                        bounds_from=rides.select(F.col("event_time").alias("at")))
    peak = F.max(F.struct("riding", (-F.unix_micros("at")).alias("earliest")))
    return (load.groupBy(floor_time("at", "hour").alias("hour_start")).agg(peak.alias("peak")).where("peak.riding > 0")
            .select("hour_start", F.col("peak.riding").alias("peak_rides"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at")))
