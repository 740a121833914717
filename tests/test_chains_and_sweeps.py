"""Jobs whose rows depend on the rows before them, against plain loops over made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from eventide.operators import ads, logs, rides, rollup
from eventide.operators.iterate import countdown, feed_back
from eventide.sources.schemas import AD_CLICKS, AD_FEEDBACK, AD_IMPRESSIONS, CLICK_MESSAGES
from eventide.streaming.ads import joined_stream, read_logs, run_ad_log_join
from eventide.streaming.counters import read_counters, run_counted_load

HOUR = 3600 * 1_000_000
T0 = dt.datetime(2024, 3, 1)


def impressions(draw, n):
    """One user with a third of all rows, times on half hours so that gaps of exactly a day occur."""
    rows = [(draw.randrange(600) * HOUR // 2, i, draw.choice([7, 7, None, *range(4)]), draw.choice([1, 1, 2]), 1, 1) for i in range(n)]
    return rows + rows[:20]


def test_capped_impressions_equal_a_loop(spark):
    rows = impressions(random.Random(1), 900)
    want, last = {}, {}
    for ts, rid, user, campaign, *_ in sorted(set(rows), key=lambda r: r[:2]):
        pair = (user, campaign)
        if user is None or pair not in last or ts - last[pair][0] > 24 * HOUR:
            want[ts, rid] = 0
            last[pair] = (ts, rid)
        else:
            want[last[pair]] += 1
    got = ads.frequency_capped(spark.createDataFrame(rows, AD_IMPRESSIONS)).collect()
    assert {(r.ts_us, r.random_id): r.suppressed for r in got} == want and len(got) == len(want)
    assert ads.frequency_capped(spark.createDataFrame([], AD_IMPRESSIONS)).count() == 0


def test_reach_curve_equals_a_loop(spark):
    rows = impressions(random.Random(2), 700)
    clicks = [r[:2] for r in rows[::5]] + [(rows[1][0] + 1, rows[1][1])]
    want, seen = [], {}
    for ts, rid, user, campaign, *_ in sorted(set(rows), key=lambda r: r[:2]):
        n, users, hits = seen.get(campaign, (0, frozenset(), 0))
        seen[campaign] = n, users, hits = n + 1, users | {user} - {None}, hits + ((ts, rid) in clicks)
        if n % 50 == 0:
            want.append((campaign, n, len(users), hits))
    got = ads.campaign_reach_curve(spark.createDataFrame(rows, AD_IMPRESSIONS), spark.createDataFrame(clicks, AD_CLICKS))
    assert sorted(got.select("campaign_id", "impressions", "users", "clicked").collect()) == sorted(want)


def test_peak_load_of_each_hour(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    draw = random.Random(3)
    spans = [(0, 30), (30, 60), (200, 560), (600, 600), (700, 690)] + [(s, s + draw.randrange(1, 300)) for s in draw.choices(range(900, 1200, 5), k=40)]
    rows = [(i, start, at(t), T0) for i, span in enumerate(spans) for start, t in zip((True, False), span)]
    rows += [(0, False, at(999), at(1)), (99, True, at(5), T0)]  # a repeated END that came later, a ride without an END
    events = spark.createDataFrame(rows, "ride_id long, is_start boolean, event_time timestamp, arrival_ts timestamp")
    want = {}
    for minute in range(0, 1500):
        riding = sum(a <= minute < b for a, b in spans)
        hour = at(minute // 60 * 60)
        if riding > want.get(hour, (0,))[0]:
            want[hour] = (riding, at(minute))
    assert {r.hour_start: (r.peak_rides, r.peak_at) for r in rides.fleet_peak_load(events).collect()} == want


def test_precursors_exclude_both_ends(spark):
    draw = random.Random(4)
    kinds = ["DEADLY ADMIN", "WARNING ADMIN", "WARNING ADMIN", "WARNING USER", "warning ADMIN"]
    rows = [(i, draw.choice("aaab"), T0 + dt.timedelta(minutes=15 * draw.randrange(60)), draw.choice(kinds), None) for i in range(400)]
    lines = spark.createDataFrame(rows, "log_id long, file_name string, logged_at timestamp, line string, marker_ts timestamp")
    hour, want = dt.timedelta(hours=1), {}
    for log_id, name, t, line, _ in rows:
        if line == "DEADLY ADMIN":
            before = [r[2] for r in rows if r[1] == name and r[3] == "WARNING ADMIN" and t - hour < r[2] < t]
            want[log_id] = (len(before), min(before, default=None))
    assert {r.log_id: (r.warning_count, r.first_warning_at) for r in logs.deadly_event_precursors(lines).collect()} == want


def click(offset, day, clock, page="/a"):
    value = f'{{"timestamp":"{clock}","page":"{page}"}}'.encode()
    return (0, offset, T0 + dt.timedelta(days=day), value)


def test_a_day_loaded_twice_changes_nothing(spark, tmp_path):
    rows = [click(0, 0, "01-03-2024 10:00:00:000"), click(1, 0, "01-03-2024 10:00:00:000"), click(2, 1, "01-03-2024 10:00:00:000"),
            click(3, 1, "01-03-2024 10:59:00:000"), click(4, 1, "02-03-2024 00:00:00:000", "/b"), (0, 5, T0, b"no message")]
    messages, out = spark.createDataFrame(rows, CLICK_MESSAGES), str(tmp_path / "hours")
    day = T0.date()
    table = lambda: sorted(map(tuple, rollup.read_hours(spark, out).drop("hour_start").collect()))
    for i in (0, 0, 1):
        rollup.load_day(messages, day + dt.timedelta(days=i), out)
    want = [("/a", 2, day, day + dt.timedelta(days=1), 2), ("/b", 1, day + dt.timedelta(days=1), day + dt.timedelta(days=1), 1)]
    assert table() == want
    rollup.load_day(messages, day + dt.timedelta(days=1), out)
    assert table() == want


def test_steps_are_repeated_until_nothing_is_fed_back(spark):
    values = spark.createDataFrame([(i, v) for i, v in enumerate([0, 1, 3, -2])], "ride_id int, start_value int")
    step = lambda rows: rows.withColumns({"final_value": F.col("final_value") - 1, "steps": F.col("steps") + 1})
    looped = feed_back(values.withColumn("final_value", F.col("start_value")).withColumn("steps", F.lit(0)),
                       step, F.col("final_value") > 0, F.col("final_value") <= 0)
    assert sorted(looped.collect()) == sorted(countdown(values).collect())

    # halve even numbers, triple odd ones and add one: no formula tells the number of rounds
    def rounds(n):
        return 0 if n == 1 else 1 + rounds(n // 2 if n % 2 == 0 else 3 * n + 1)
    halve = lambda rows: rows.select("start", F.expr("IF(n % 2 = 0, n div 2, 3 * n + 1)").alias("n"), (F.col("rounds") + 1).alias("rounds"))
    got = feed_back(spark.range(2, 20).selectExpr("id AS start", "id AS n", "0 AS rounds"), halve, F.col("n") > 1, F.col("n") == 1)
    assert {r.start: r.rounds for r in got.collect()} == {n: rounds(n) for n in range(2, 20)}


def test_live_logs_wait_for_late_partners_and_survive_a_restart(spark, tmp_path):
    day = 24 * HOUR
    shown = lambda ts, i: (ts, i, 1, 1, 1, 1)
    seen = lambda ts, i: (ts, i, Decimal(5), Decimal(6), 1, 1)
    batches = [([], [seen(day, 1)], [(day, 1)]),  # feedback and click before their impression
               ([shown(day, 1), shown(day, 2), shown(day, 2), shown(day, 3)], [seen(day, 2)], [(day + 1, 2)]),
               ([shown(90 * day, 0)], [seen(90 * day, -1)], [(90 * day, -2)])]  # far-future rows end all waiting
    for i, parts in enumerate(batches):
        for name, rows, schema in zip("ifc", parts, (AD_IMPRESSIONS, AD_FEEDBACK, AD_CLICKS)):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}/{i}")
        streams = [spark.readStream.schema(s).parquet(f"{tmp_path}/{n}/*") for n, s in zip("ifc", (AD_IMPRESSIONS, AD_FEEDBACK, AD_CLICKS))]
        run_ad_log_join(*streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint", disorder="10 days")
    assert sorted((r.random_id, r.clicked) for r in read_logs(spark, f"{tmp_path}/out").collect()) == [(1, True), (2, False)]


def test_live_log_rows_that_belong_together_wait_as_one_entry(spark, tmp_path):
    rows = [(AD_IMPRESSIONS, [(HOUR, i, 1, 1, 1, 1) for i in range(9)]), (AD_CLICKS, [(HOUR, i) for i in range(9)]),
            (AD_FEEDBACK, [(HOUR, i, Decimal(5), Decimal(6), 1, 1) for i in range(9)])]
    for n, (schema, log) in enumerate(rows):
        spark.createDataFrame(log * 2, schema).write.parquet(f"{tmp_path}/{n}")
    imps, clicks, feedback = (spark.readStream.schema(schema).parquet(f"{tmp_path}/{n}") for n, (schema, _) in enumerate(rows))
    query = (joined_stream(imps, feedback, clicks, "1 hour").writeStream.format("memory").queryName("waiting_ads")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"]) == 9


def test_counters_go_on_after_a_restart(spark, tmp_path):
    totals = lambda: {r.counter: r.total for r in read_counters(spark, f"{tmp_path}/out").collect()}
    assert totals() == {"num-lines": 0, "num-decoded": 0, "num-rejected": 0}
    for i in range(2):
        rows = [click(i, 0, "01-03-2024 10:00:00:000"), (0, 9, T0, None), (0, 8, T0, b"{}")]
        spark.createDataFrame(rows, CLICK_MESSAGES).write.parquet(f"{tmp_path}/in/{i}")
        run_counted_load(spark.readStream.schema(CLICK_MESSAGES).parquet(f"{tmp_path}/in/*"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert totals() == {"num-lines": 3 * i + 3, "num-decoded": i + 1, "num-rejected": 2 * i + 2}
