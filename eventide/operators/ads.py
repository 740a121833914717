"""Ad-log analytics: impressions joined with feedback and clicks.

An impression is identified by ``(ts_us, random_id)``; feedback and clicks
carry the same key.  Exact repeated rows count once.  A click matches only
on the exact key: a near-copy a few microseconds later is another key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import floor_time, from_micros
from eventide.operators.chains import follow_chains
from eventide.operators.dedup import pick_per_key
from eventide.operators.joins import interval_join, window_join
from eventide.operators.scan import Scan, ordered_scan
from eventide.session import work_dir

KEY = ["ts_us", "random_id"]
IMPRESSION_COLUMNS = ["ts_us", "random_id", "user_id", "campaign_id", "group_id", "ad_id"]
FEEDBACK_COLUMNS = ["url_hash", "domain_hash", "zone_id", "feedtag"]


def distinct_impressions(imps: DataFrame) -> DataFrame:
    """One impression per key (repeats are copies; any difference is settled
    deterministically by the smallest row)."""
    return pick_per_key(imps, KEY, [], largest=False)


def impression_feedback(imps: DataFrame, feedback: DataFrame) -> DataFrame:
    i = distinct_impressions(imps)
    f = pick_per_key(feedback, KEY, [], largest=False)
    return i.join(f, KEY, "inner").select(*IMPRESSION_COLUMNS, *FEEDBACK_COLUMNS)


def click_keys(clicks: DataFrame) -> DataFrame:
    return clicks.select(*KEY).distinct()


def flag_clicked(rows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add ``clicked``: one left join to the distinct click keys."""
    keys = click_keys(clicks).withColumn("_hit", F.lit(True))
    return (rows.join(keys, KEY, "left")
            .withColumn("clicked", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))


def ad_log(imps: DataFrame, feedback: DataFrame, clicks: DataFrame) -> DataFrame:
    return flag_clicked(impression_feedback(imps, feedback), clicks)


def clicked_impressions(imps, feedback, clicks) -> DataFrame:
    return (impression_feedback(imps, feedback).join(click_keys(clicks), KEY, "left_semi")
            .withColumn("clicked", F.lit(True)))


def unclicked_impressions(imps, feedback, clicks) -> DataFrame:
    return (impression_feedback(imps, feedback).join(click_keys(clicks), KEY, "left_anti")
            .withColumn("clicked", F.lit(False)))


def campaign_hourly_ctr(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    flagged = flag_clicked(distinct_impressions(imps).select("ts_us", "random_id", "campaign_id"),
                           clicks)
    agg = (flagged.groupBy("campaign_id", floor_time(from_micros("ts_us"), "hour").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("impressions"),
                F.count(F.when(F.col("clicked"), 1)).alias("clicked")))
    return agg.withColumn("ctr", F.col("clicked") / F.col("impressions"))


def approx_campaign_unique_users(imps: DataFrame, rsd: float = 0.01) -> DataFrame:
    distinct = distinct_impressions(imps)
    return (distinct.groupBy("campaign_id", F.to_date(from_micros("ts_us")).alias("day"))
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def zone_click_rates(imps, feedback, clicks) -> DataFrame:
    rows = ad_log(imps, feedback, clicks)
    agg = rows.groupBy("zone_id").agg(F.count(F.lit(1)).alias("impressions"),
                                      F.count(F.when(F.col("clicked"), 1)).alias("clicked"))
    return agg.withColumn("click_rate", F.col("clicked") / F.col("impressions"))


def impression_click_window_join(imps: DataFrame, clicks: DataFrame, size_us: int,
                                 slide_us: int | None = None) -> DataFrame:
    j = window_join(imps.select("random_id", F.col("ts_us").alias("its")),
                    clicks.select("random_id", F.col("ts_us").alias("cts")),
                    "random_id", "its", "cts", size_us, slide_us)
    return j.select(F.timestamp_micros("window_start_us").alias("window_start"), "random_id",
                    F.col("l_its").alias("impression_ts_us"), F.col("r_cts").alias("click_ts_us"))


def click_attribution(imps: DataFrame, clicks: DataFrame, within_us: int = 1_000_000) -> DataFrame:
    i = distinct_impressions(imps).select("random_id", "ts_us", "campaign_id")
    c = click_keys(clicks)
    j = interval_join(i, c, "random_id", "ts_us", "ts_us", 0, within_us)
    return j.select(F.col("l_ts_us").alias("impression_ts_us"), "random_id",
                    F.col("r_ts_us").alias("click_ts_us"),
                    (F.col("r_ts_us") - F.col("l_ts_us")).alias("delay_us"),
                    F.col("l_campaign_id").alias("campaign_id"))


def with_event_time(feedback: DataFrame) -> DataFrame:
    return feedback.withColumn("event_time", from_micros("ts_us"))


def dedup_window_priority(rows: DataFrame, keys: list[str], window_col: str, flag_col: str,
                          order_col: str) -> DataFrame:
    """One row per key and window: the first flagged row, else the last row.

    A ``max(struct(...))`` aggregate ranks flagged rows above the others,
    earlier flagged rows above later ones and later unflagged rows above
    earlier ones, so the choice is made with partial aggregation.
    """
    rank = [F.col(flag_col),
            F.when(F.col(flag_col), -F.col(order_col)).otherwise(F.col(order_col))]
    return pick_per_key(rows, keys + [window_col], rank)


def ad_log_by_priority(imps: DataFrame, feedback: DataFrame, clicks: DataFrame) -> DataFrame:
    """The ad log computed without an anti join: the joined rows and the
    clicked rows are merged, and per impression and second the clicked
    version wins."""
    joined = impression_feedback(imps, feedback)
    clicked = joined.join(click_keys(clicks), KEY, "left_semi")
    cands = (joined.withColumn("clicked", F.lit(False)).withColumn("_order", F.lit(0))
             .unionByName(clicked.withColumn("clicked", F.lit(True)).withColumn("_order", F.lit(1)))
             .withColumn("_window", F.floor(F.col("ts_us") / 1_000_000)))
    return dedup_window_priority(cands, KEY, "_window", "clicked", "_order").drop("_order", "_window")


def frequency_capped(imps: DataFrame, cap_us: int = 24 * 3600 * 1_000_000) -> DataFrame:
    """Impressions that count when a user sees a campaign once per ``cap_us`` at most.

    An impression counts if the last counted one of its user and campaign is
    more than ``cap_us`` ago.  ``suppressed`` is how many were left out before
    the next counted one.  Impressions without a user always count.
    """
    rows = distinct_impressions(imps.select(*KEY, "user_id", "campaign_id"))
    pair = ["user_id", "campaign_id"]
    known = rows.where("user_id IS NOT NULL")
    # Each impression's place in its pair, and how many there are up to the end of its cap.
    own = known.select("*", F.col("ts_us").alias("at"), F.lit(0).alias("kind"))
    end = known.select("*", (F.col("ts_us") + cap_us).alias("at"), F.lit(1).alias("kind"))
    tie = F.when(F.col("kind") == 0, F.col("random_id"))
    counted = ordered_scan(own.union(end), pair, ["at", "kind", tie],
                           [Scan("count", F.when(F.col("kind") == 0, 1), "n", inclusive=True)], bounds_from=known.select(F.col("ts_us").alias("at")))
    placed = counted.groupBy(*KEY, *pair).agg(F.max(F.when(F.col("kind") == 0, F.col("n"))).alias("place"),
                                              F.max(F.when(F.col("kind") == 1, F.col("n"))).alias("last_capped"))
    folder = work_dir(imps.sparkSession, "capped-impressions")
    placed.write.parquet(folder)
    placed = imps.sparkSession.read.parquet(folder)

    node = lambda place: F.struct(*pair, place.alias("place"))
    sizes = placed.groupBy(*pair).agg(F.max("place").alias("n"))
    # Most pairs are over before the first cap ends; only the others have a chain.
    links = (placed.join(sizes.where("n > 1"), pair).where("last_capped < n")
             .select(node(F.col("place")).alias("node"), node(F.col("last_capped") + 1).alias("next")))
    reached = follow_chains(links, sizes.select(node(F.lit(1).cast("long")).alias("node"))).select("node.*")
    kept = (placed.join(reached, [*pair, "place"])
            .select(*KEY, *pair, (F.col("last_capped") - F.col("place")).alias("suppressed")))
    return kept.unionByName(rows.where("user_id IS NULL").withColumn("suppressed", F.lit(0).cast("long")))


def campaign_reach_curve(imps: DataFrame, clicks: DataFrame, every: int = 50) -> DataFrame:
    """After every so many impressions of a campaign, the users reached and impressions clicked so far."""
    rows = distinct_impressions(imps.select(*KEY, "user_id", "campaign_id"))
    first = (rows.where("user_id IS NOT NULL").groupBy("campaign_id", "user_id").agg(F.min(F.struct(*KEY)).alias("key"))
             .select("campaign_id", "key.*", F.lit(1).alias("new_user")))
    marked = flag_clicked(rows, clicks).join(first, ["campaign_id", *KEY], "left")
    curve = ordered_scan(marked, ["campaign_id"], ["ts_us", "random_id"], [
        Scan("count", None, "impressions", inclusive=True), Scan("count", "new_user", "users", inclusive=True),
        Scan("count", F.when(F.col("clicked"), 1), "clicks", inclusive=True)], bounds_from=imps)
    return curve.where(F.col("impressions") % every == 0).select(
        "campaign_id", "impressions", from_micros("ts_us").alias("reached_at"), "users", F.col("clicks").alias("clicked"))


def touch_credit(imps: DataFrame, clicks: DataFrame, before_us: int = 7 * 24 * 3600 * 1_000_000) -> DataFrame:
    """Each campaign's share of the clicks that its impressions led up to.

    A clicked impression gives one credit, in equal shares to all impressions
    that its user saw in the ``before_us`` before it, itself included; without a
    known user it keeps the credit.  How many impressions share a credit, and
    the shares that fall into an impression's time, are differences of running
    sums, so no impression is paired with a click.  Shares are summed as decimals:
    an impression that no click follows gets exactly nothing.
    """
    rows = flag_clicked(distinct_impressions(imps.select(*KEY, "user_id", "campaign_id")), clicks)
    known = rows.where("user_id IS NOT NULL")
    times = imps.select(F.col("ts_us").alias("at"))

    def marked(frame: DataFrame, shift_us: int, kind: int) -> DataFrame:
        return frame.withColumns({"at": F.col("ts_us") + shift_us, "kind": F.lit(kind)})

    # Of equal times, a range begins before the rows it counts and ends behind them.
    clicked = known.where("clicked")
    counted = ordered_scan(marked(clicked, -before_us, 0).union(marked(known, 0, 1)).union(marked(clicked, 0, 2)),
                           ["user_id"], ["at", "kind", "random_id"],
                           [Scan("count", F.when(F.col("kind") == 1, 1), "n", inclusive=True)], bounds_from=times)
    share = F.round(1 / F.sum(F.when(F.col("kind") == 2, F.col("n")).otherwise(-F.col("n"))), 13).cast("decimal(14,13)")
    shares = counted.where("kind <> 1").groupBy(*KEY, "user_id").agg(share.alias("share"))

    seen = known.select(*KEY, "user_id", "campaign_id", F.lit(None).cast("decimal(14,13)").alias("share"))
    given = shares.select(*KEY, "user_id", F.lit(None).cast("int").alias("campaign_id"), "share")
    summed = ordered_scan(marked(seen, 0, 0).union(marked(given, 0, 1)).union(marked(seen, before_us, 2)),
                          ["user_id"], ["at", "kind", "random_id"],
                          [Scan("sum", "share", "total", inclusive=True)], bounds_from=times)
    credit = summed.where("kind <> 1").groupBy("campaign_id").agg(
        F.sum(F.when(F.col("kind") == 2, F.col("total")).otherwise(-F.col("total"))).alias("shared"))
    campaigns = rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicked"),
        F.count_if(F.col("clicked") & F.col("user_id").isNull()).alias("own"))
    return campaigns.join(credit, "campaign_id", "left").select(
        "campaign_id", "impressions", "clicked",
        (F.col("own") + F.coalesce(F.col("shared").cast("double"), F.lit(0.0))).alias("credit"))
