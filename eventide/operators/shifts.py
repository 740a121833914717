"""Working days of drivers: the shifts they drove and the taxis they shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.money import cents, exact_sum
from eventide.operators.dedup import pick_per_key
from eventide.operators.iterate import feed_back
from eventide.operators.rides import sessions_open_until


def driver_shifts(rides: DataFrame, fares: DataFrame, pause_us: int = 30 * 60 * 1_000_000) -> DataFrame:
    """Rides and earnings per working shift.

    A ride keeps its driver's shift open until ``pause_us`` after its end, so a
    long ride allows a later next one.  A ride without a usable END ends as it starts.
    """
    event = F.struct("arrival_ts", "event_time", "driver_id")
    first = lambda is_start: F.min(F.when(F.col("is_start") == is_start, event))
    trips = (rides.groupBy("ride_id").agg(first(True).alias("s"), first(False).alias("e")).where("s IS NOT NULL")
             .select("ride_id", "s.driver_id", F.col("s.event_time").alias("start_time"),
                     F.greatest("s.event_time", "e.event_time").alias("end_time")))
    paid = pick_per_key(fares, ["ride_id"], [F.col("arrival_ts"), F.col("total_fare")], columns=["arrival_ts", "total_fare"])
    trips = trips.join(paid.select("ride_id", cents("total_fare").alias("fare")), "ride_id", "left")
    numbered = sessions_open_until(trips, "driver_id", "start_time", [F.col("ride_id")],
                                   F.unix_micros("end_time") + pause_us,
                                   bounds_from=rides.select(F.col("event_time").alias("start_time")))
    return (numbered.groupBy("driver_id", "session_no")
            .agg(F.min("start_time").alias("shift_start"), F.max("end_time").alias("shift_end"),
                 F.count(F.lit(1)).alias("ride_count"),
                 F.coalesce(exact_sum(F.col("fare"), 16), F.lit(0).cast("decimal(16,2)")).alias("earnings"))
            .drop("session_no"))


def closer_links(links: DataFrame) -> DataFrame:
    """One round of linking drivers (``driver_id``, ``other``) to smaller ones of their group.

    First all larger neighbours of a driver, then the driver and all smaller ones, are
    linked to the smallest of them.  Each round about halves the longest chain;
    no driver's neighbours are gathered in one row.  ``moved`` tells whether
    the links of the day changed.
    """
    node = ["day", "driver_id"]
    link = [*node, "other"]

    def to_smallest(rows: DataFrame) -> DataFrame:
        smallest = rows.groupBy(*node).agg(F.min("other").alias("smallest"))
        return rows.join(smallest, node)

    turned = links.select("day", F.col("other").alias("driver_id"), F.col("driver_id").alias("other"))
    larger = to_smallest(links.select(*link).union(turned)).where("other >= driver_id")
    larger = larger.select("day", F.col("other").alias("driver_id"), F.col("smallest").alias("other")).distinct()
    after = to_smallest(larger).select("day", F.col("other").alias("driver_id"), F.col("smallest").alias("other"))
    after = after.union(larger.groupBy(*node).agg(F.min("other")))
    own = links.where("driver_id = other").select(*link)
    compared = (links.select(*link, F.lit(True).alias("old"), F.lit(False).alias("new"))
                .union(after.union(own).select(*link, F.lit(False), F.lit(True)))
                .groupBy(*link).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    days = compared.groupBy("day").agg(F.max(F.col("old") != F.col("new")).alias("moved"))
    return compared.where("new").select(*link).join(days, "day")


def shared_taxi_groups(rides: DataFrame) -> DataFrame:
    """Per day, the drivers linked by taxis they shared, directly or through others.

    The links of a day go round again until a round leaves them as they are.
    """
    used = rides.select(F.to_date("event_time").alias("day"), "taxi_id", "driver_id").distinct()
    smallest = used.groupBy("day", "taxi_id").agg(F.min("driver_id").alias("other"))
    links = used.join(smallest, ["day", "taxi_id"]).select("day", "driver_id", "other")
    links = links.union(used.select("day", "driver_id", F.col("driver_id").alias("other"))).distinct()
    settled = feed_back(links.withColumn("moved", F.lit(True)), closer_links, F.col("moved"), ~F.col("moved"))
    members = settled.groupBy("day", "driver_id").agg(F.min("other").alias("group_id"))
    sizes = members.groupBy("day", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, ["day", "group_id"]).select("day", "driver_id", "group_id", "group_size")
