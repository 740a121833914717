"""Hand-made rows for cases that the stored tables do not hold."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from eventide.operators.iterate import countdown
from eventide.operators.rides import ride_fare_reconciliation
from eventide.operators.scan import segment_of
from eventide.operators.shapes import item_roles
from eventide.operators.user_code import MergeableAggregate, window_aggregate, window_apply
from eventide.plans import fares
from eventide.sources.schemas import TAXI_FARES, TAXI_RIDES
from tests.compare import data_dir, rows_of_spark

NOON = dt.datetime(2024, 3, 1, 12)


def test_countdown_has_no_limit_on_rows_or_steps(spark):
    values = spark.range(1_200_000).select(F.col("id").alias("ride_id"), F.lit(2).alias("start_value"))
    assert countdown(values).where("final_value = 0 AND steps = 2").count() == 1_200_000
    odd = spark.createDataFrame([(1, 101), (2, 0), (3, -4), (4, None)], "ride_id long, start_value int")
    assert sorted(map(tuple, countdown(odd).collect())) == [(1, 101, 0, 101), (2, 0, -1, 1), (3, -4, -5, 1)]


def test_a_null_driver_is_no_missing_ride(spark):
    rides = [(i, True, NOON, 1.0, 2.0, 3.0, 4.0, 1, 1, None, NOON) for i in (1, 2)]
    paid = [(i, 1, None, NOON, "CARD", 1.0, 0.0, 9.0, NOON) for i in (1, 3)]
    got = ride_fare_reconciliation(spark.createDataFrame(rides, TAXI_RIDES), spark.createDataFrame(paid, TAXI_FARES))
    assert sorted((r.ride_id, r.issue) for r in got.collect()) == [(2, "no_fare"), (3, "no_ride")]


def test_user_code_is_called_once_for_a_null_key(spark):
    rows = spark.createDataFrame([(None, NOON), (None, NOON), (7, NOON), (None, NOON)], "k long, at timestamp")
    got = window_apply(rows, ["k"], "at", 3_600_000_000, lambda key, start, end, r: pd.DataFrame({"n": [len(r)]}), "n long")
    assert sorted(r.n for r in got.collect()) == [1, 3]


def test_user_code_gets_whole_groups_across_batches(spark):
    """Groups longer than an Arrow batch, and numbers beside nulls of other groups, arrive unchanged."""
    big = 2 ** 60 + 1
    rows = spark.range(9000).select(
        F.when(F.col("id") < 5000, 1).otherwise(F.col("id")).alias("k"), F.lit(NOON).alias("at"),
        F.when(F.col("id") % 7 != 6, F.col("id") + big).alias("v"), (F.col("id") % 2 == 0).alias("even"))

    def seen(key, start, end, r):
        assert list(r.columns) == ["k", "at", "v", "even"] and r.index[0] == 0 and r.index[-1] == len(r) - 1
        return [{"k": key[0], "n": len(r), "v": None if r["v"].isna().any() else int(r["v"].max()), "start": start}]

    got = {r.k: r for r in window_apply(rows, ["k"], "at", 3_600_000_000, seen, "k long, n long, v long, start timestamp").collect()}
    assert len(got) == 4001 and got[1].n == 5000 and {r.start for r in got.values()} == {NOON}
    assert all(got[k].n == 1 and got[k].v == (None if k % 7 == 6 else k + big) for k in range(5000, 9000))


def test_many_small_groups_share_their_batches(spark):
    rows = spark.range(3000).select(F.col("id").alias("k"), F.lit(NOON).alias("at"))
    made = window_apply(rows, ["k"], "at", 3_600_000_000, lambda key, start, end, r: [{"k": key[0]}], "k long")
    batches = made.mapInArrow(lambda parts: (p.slice(0, 1) for p in parts if p.num_rows), "k long").count()
    assert made.count() == 3000 and "FlatMapGroups" not in made._jdf.queryExecution().toString() and batches < 300


class Ids(MergeableAggregate):
    create = lambda self: ()
    add = lambda self, acc, rows: acc + tuple(rows["v"])
    merge = lambda self, a, b: a + b
    result = lambda self, acc: {"ids": ",".join(map(str, sorted(acc)))}


def test_aggregate_adds_each_row_once_to_its_group(spark):
    rows = spark.range(4500).select((F.col("id") % 3).alias("k"), F.lit(NOON).alias("at"), F.col("id").alias("v"))
    made = window_aggregate(rows, ["k"], "at", 3_600_000_000, Ids(), "ids string")
    assert {r.k: r.ids for r in made.collect()} == {k: ",".join(map(str, range(k, 4500, 3))) for k in range(3)}
    assert "FlatMapGroups" not in made._jdf.queryExecution().toString()


def test_results_do_not_depend_on_the_session_time_zone(spark):
    want = rows_of_spark(fares.driver_daily_earnings(spark, data_dir("sf0.001")))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert rows_of_spark(fares.driver_daily_earnings(spark, data_dir("sf0.001"))) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_segments_follow_the_order_and_the_plan_stays_small(spark):
    rows = spark.range(20_000).select((F.col("id") * F.col("id")).alias("v"))
    segment = segment_of(rows, [F.col("v")], 10_000)
    assert len(str(segment)) < 40_000
    got = [r.s for r in rows.select("v", segment.alias("s")).orderBy("v").collect()]
    assert got == sorted(got) and len(set(got)) > 3000


def test_rule_roles_join_on_the_shape(spark):
    rules = spark.createDataFrame([("r", "A", "B", NOON), ("same", "A", "A", NOON)],
                                  "rule_name string, first_shape string, second_shape string, valid_from timestamp")
    items = spark.createDataFrame([(1, NOON, "RED", "A"), (2, NOON, "RED", "C")], "item_id long, ts timestamp, color string, shape string")
    got = item_roles(items, rules)
    assert sorted((r.rule_name, r.is_first, r.is_second) for r in got.collect()) == [("r", True, False), ("same", True, True)]
    assert "NestedLoop" not in got._jdf.queryExecution().toString()
