"""Less common forms of joins and windows, on hand-made rows."""

import datetime as dt
import time

from pyspark.sql import functions as F
from eventide.operators.joins import interval_join
from eventide.operators.rides import with_sessions

NOON = dt.datetime(2024, 3, 1, 12)


def test_interval_join_without_its_bounds(spark):
    left = spark.createDataFrame([("k", 100)], "k string, t long")
    right = spark.createDataFrame([("k", t) for t in (95, 96, 104, 105)], "k string, t long")
    found = lambda **bounds: sorted(r.r_t for r in interval_join(left, right, "k", "t", "t", -5, 5, **bounds).collect())
    assert found() == [95, 96, 104, 105]
    assert found(with_lower=False) == [96, 104, 105]
    assert found(with_lower=False, with_upper=False) == [96, 104]


def test_session_gap_of_each_row(spark):
    # the first row keeps its session open for an hour, past the short gap of the second
    rows = [(1, NOON, 60), (1, NOON + dt.timedelta(minutes=5), 1), (1, NOON + dt.timedelta(minutes=59), 1),
            (1, NOON + dt.timedelta(minutes=61), 1)]
    df = spark.createDataFrame(rows, "k int, t timestamp, gap int")
    number = lambda gap: [r.session_no for r in with_sessions(df, "k", "t", [], gap).orderBy("t").collect()]
    assert number(F.col("gap")) == [1, 1, 1, 2]
    assert number(10) == [1, 1, 2, 2]
