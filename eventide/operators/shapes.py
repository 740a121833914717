"""Coloured shape items: late-data windows, pair rules, previous values.

Items arrive in ``(arrival_ts, item_id)`` order and are windowed by their
event time ``ts`` into one-minute windows per colour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.lateness import DROPPED, ON_TIME, revision_history, with_lateness
from eventide.operators.scan import Scan, ordered_scan

def arrival_order():
    return [F.col("arrival_ts"), F.col("item_id")]
MINUTE_US = 60 * 1_000_000


def coloured(items: DataFrame) -> DataFrame:
    return items.filter(F.col("color").isNotNull())


def classify(items: DataFrame, allowed_us: int = 0) -> DataFrame:
    return with_lateness(coloured(items), arrival_order(), "ts", MINUTE_US, 0, allowed_us,
                         bounds_from=items)


def window_counts(classified: DataFrame, keep) -> DataFrame:
    return (classified.filter(keep).groupBy("color", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("item_count")))


def window_drop_late(items: DataFrame) -> DataFrame:
    return window_counts(classify(items), F.col("status") == ON_TIME)


def window_allowed_lateness(items: DataFrame, allowed_us: int = MINUTE_US) -> DataFrame:
    return window_counts(classify(items, allowed_us), F.col("status") != DROPPED)


def late_rows(items: DataFrame) -> DataFrame:
    c = classify(items)
    return c.filter(F.col("status") != ON_TIME).select("item_id", "color", "ts", "arrival_ts",
                                                       "window_start")


def window_revisions(items: DataFrame, allowed_us: int = MINUTE_US) -> DataFrame:
    return revision_history(classify(items, allowed_us), ["color"], arrival_order(),
                            bounds_from=items)


def rule_versions(rules: DataFrame) -> DataFrame:
    """Each rule row with the time its version stops being valid."""
    w = Window.partitionBy("rule_name").orderBy("valid_from")
    return rules.select("rule_name", "first_shape", "second_shape", "valid_from",
                        F.lead("valid_from").over(w).alias("valid_to"))


def item_roles(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Items joined to the rule version in force at their time, with their
    roles under it: ``is_first`` and ``is_second``.  Each version stands once
    for each of its shapes, so an item meets only versions that name its shape."""
    shape = F.explode(F.array_distinct(F.array("first_shape", "second_shape"))).alias("of_shape")
    versions = rule_versions(rules).select("*", shape)
    it = items.filter(F.col("color").isNotNull() & F.col("shape").isNotNull())
    cond = (it["shape"] == versions["of_shape"]) & (it["ts"] >= versions["valid_from"]) & (
        versions["valid_to"].isNull() | (it["ts"] < versions["valid_to"]))
    return (it.join(versions, cond, "inner")
            .select("color", "rule_name", "item_id", "ts",
                    F.coalesce(F.col("shape") == F.col("first_shape"), F.lit(False)).alias("is_first"),
                    F.coalesce(F.col("shape") == F.col("second_shape"), F.lit(False)).alias("is_second")))


def pair_with_next_second(roles: DataFrame, bounds_from: DataFrame | None = None) -> DataFrame:
    """Each first-role row with ``partner``: the item id of the next later
    second-role row of its colour and rule (null while none has come)."""
    nxt = ordered_scan(roles, ["color", "rule_name"], [-F.unix_micros("ts"), -F.col("item_id")],
                       [Scan("last", F.when(F.col("is_second"), F.col("item_id")), "partner")],
                       bounds_from=bounds_from)
    return nxt.filter(F.col("is_first"))


def rule_matches(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Per colour and rule, pair each waiting first-shape item with the next
    second-shape item.

    The rule version in force at each item's time decides its roles; an
    item waits from the moment it is a "first" until the next "second"
    of the same colour and rule, which pairs with every item then waiting.
    So each first item's partner is the next later second item: a
    descending ordered scan per (colour, rule) finds it.
    """
    firsts = pair_with_next_second(item_roles(items, rules), bounds_from=items)
    return (firsts.filter(F.col("partner").isNotNull())
            .select("color", "rule_name", F.col("item_id").alias("first_item_id"),
                    F.col("partner").alias("second_item_id")))


def previous_value_pairs(items: DataFrame) -> DataFrame:
    c = coloured(items)
    s = ordered_scan(c, ["color"], [F.col("ts"), F.col("item_id")],
                     [Scan("prev", F.coalesce(F.col("shape"), F.lit("null")), "_prev")])
    pair = F.concat(F.coalesce(F.col("_prev"), F.lit("null")), F.lit("-"),
                    F.coalesce(F.col("shape"), F.lit("null")))
    return s.select("item_id", "color", pair.alias("pair"))
