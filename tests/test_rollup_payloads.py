"""What the daily load of page views remembers of earlier days."""

import datetime as dt

from eventide.operators.rollup import load_day, read_hours
from eventide.sources.schemas import CLICK_MESSAGES


def test_copies_of_earlier_days_are_found_by_short_digests(spark, tmp_path):
    value = lambda i: b'{"timestamp": "01-03-2024 10:00:00:%03d", "page": "/a"}' % i  # made up for the test
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    rows = [(0, 100 * d + i, dt.datetime(2024, 3, 1 + d, 12), value(i)) for d in (0, 1) for i in range(d, 5 + d)]
    schema = [f.name for f in CLICK_MESSAGES]
    assert schema == ["topic_partition", "msg_offset", "broker_ts", "value"]
    for day in days:
        load_day(spark.createDataFrame(rows, CLICK_MESSAGES), day, str(tmp_path))
    (hour,) = read_hours(spark, str(tmp_path)).collect()
    assert (hour.view_count, hour.first_day, hour.last_day, hour.change_count) == (6, *days, 2)
    kept = spark.read.parquet(f"{tmp_path}/payloads").selectExpr("max(octet_length(payload))", "count(*)").first()
    assert tuple(kept) == (16, 6)


def clicks(spark, *arrivals):
    """Messages made up for the test: day of arrival and day of the click, in March 2024."""
    rows = [(0, i, dt.datetime(2024, 3, came, 12), b'{"timestamp": "%02d-03-2024 10:00:00:000", "page": "/a"}' % clicked)
            for i, (came, clicked) in enumerate(arrivals)]
    return spark.createDataFrame(rows, CLICK_MESSAGES)


def hours(spark, out):
    return sorted((r.hour_start.day, r.view_count, r.first_day.day, r.last_day.day) for r in read_hours(spark, out).collect())


def test_only_payloads_of_the_same_event_days_are_read_again(spark, tmp_path):
    messages = clicks(spark, (1, 1), (2, 2), (3, 3), (3, 3), (3, 2))
    for day in (1, 2):
        load_day(messages, dt.date(2024, 3, day), str(tmp_path))
    for file in (tmp_path / "payloads" / "day=2024-03-01").rglob("part-*.parquet"):
        file.write_bytes(b"damaged on purpose: reading this file fails")
    load_day(messages, dt.date(2024, 3, 3), str(tmp_path))
    assert hours(spark, str(tmp_path)) == [(1, 1, 1, 1), (2, 1, 2, 2), (3, 1, 3, 3)]


def test_a_table_without_event_days_is_continued(spark, tmp_path):
    messages, out = clicks(spark, (1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)), str(tmp_path)
    first = messages.limit(1).selectExpr("unhex(sha2(value, 256)) payload", "'/a' page", "timestamp '2024-03-01 10:00:00' hour_start")
    first.write.parquet(f"{out}/payloads/day=2024-03-01")
    for day in (1, 2, 3):
        load_day(messages, dt.date(2024, 3, day), out)
    assert hours(spark, out) == [(1, 1, 1, 1), (2, 1, 2, 2), (3, 1, 3, 3)]


def test_a_day_without_clicks_is_loaded(spark, tmp_path):
    nothing = [(0, i, dt.datetime(2024, 3, 1, 12), value) for i, value in enumerate((None, b"", b"no message"))]  # made up for the test
    messages = spark.createDataFrame(nothing, CLICK_MESSAGES).union(clicks(spark, (2, 1)))
    for day in (1, 2, 3):
        load_day(messages, dt.date(2024, 3, day), str(tmp_path))
    assert hours(spark, str(tmp_path)) == [(1, 1, 2, 2)]
