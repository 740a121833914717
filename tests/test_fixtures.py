"""Small hand-made cases with known answers (times, rides, items, lines)."""

import datetime as dt
from decimal import Decimal
from eventide.operators import rides as ride_ops
from eventide.operators import shapes as shape_ops
from eventide.operators import text as text_ops
from eventide.operators.ads import ad_log, impression_click_window_join
from eventide.operators.iterate import countdown
from eventide.sources.schemas import (AD_CLICKS, AD_FEEDBACK, AD_IMPRESSIONS, SHAPE_ITEMS,
                                      SHAPE_RULES, TAXI_FARES, TAXI_RIDES, TEXT_LINES)

T0 = dt.datetime(2022, 12, 14, 12, 0)


def _fares(spark, rows):
    """rows: (ride, driver, minute, tip) with one arrival per fare."""
    data = [(r, d, d, T0 + dt.timedelta(minutes=m), "CARD", float(tip), 0.0, 10.0,
             T0 + dt.timedelta(minutes=m)) for r, d, m, tip in rows]
    return spark.createDataFrame(data, TAXI_FARES)


def _items(spark, rows):
    """rows: (seq, color, minute:second after 14:00); arrival order = seq."""
    base = dt.datetime(2022, 12, 15, 14, 0)
    data = []
    for seq, name, ms in rows:
        m, s = ms.split(":")
        ts = base + dt.timedelta(minutes=int(m), seconds=int(s))
        data.append((seq, ts, base + dt.timedelta(hours=1, seconds=seq), name, "TRIANGLE"))
    return spark.createDataFrame(data, SHAPE_ITEMS)


LATE = [(1, "1", "1:11"), (2, "2", "1:02"), (3, "1", "1:57"), (4, "1", "2:06"), (5, "1", "2:11"),
        (6, "1", "2:34"), (7, "1", "1:44"), (8, "2", "1:43"), (9, "2", "1:55"), (10, "2", "2:55"),
        (11, "2", "1:57")]


def _counts(df):
    return {(r.color, r.window_start.minute): r.item_count for r in df.collect()}


def test_lateness_windows(spark):
    items = _items(spark, LATE)
    assert _counts(shape_ops.window_drop_late(items)) == {("1", 1): 2, ("2", 1): 1, ("1", 2): 3,
                                                          ("2", 2): 1}
    assert sorted(r.item_id for r in shape_ops.late_rows(items).collect()) == [7, 8, 9, 11]
    assert _counts(shape_ops.window_allowed_lateness(items)) == {("1", 1): 3, ("2", 1): 4,
                                                                 ("1", 2): 3, ("2", 2): 1}
    rev = sorted((r.color, r.window_start.minute, r.revision, r.item_count)
                 for r in shape_ops.window_revisions(items).collect())
    assert rev == [("1", 1, 1, 2), ("1", 1, 2, 3), ("1", 2, 1, 3),
                   ("2", 1, 1, 1), ("2", 1, 2, 2), ("2", 1, 3, 3), ("2", 1, 4, 4), ("2", 2, 1, 1)]


def test_rule_matching_chains_and_pairs(spark):
    base = dt.datetime(2024, 3, 1)
    shapes = ["RECTANGLE", "RECTANGLE", "TRIANGLE", "TRIANGLE", "RECTANGLE", "TRIANGLE"]
    items = spark.createDataFrame(
        [(i + 1, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i), "RED", s)
         for i, s in enumerate(shapes)], SHAPE_ITEMS)
    rules = spark.createDataFrame([("r_t", "RECTANGLE", "TRIANGLE", base),
                                   ("r_r", "RECTANGLE", "RECTANGLE", base)], SHAPE_RULES)
    got = sorted((r.rule_name, r.first_item_id, r.second_item_id)
                 for r in shape_ops.rule_matches(items, rules).collect())
    assert got == [("r_r", 1, 2), ("r_r", 2, 5), ("r_t", 1, 3), ("r_t", 2, 3), ("r_t", 5, 6)]


def test_rule_redefinition_keeps_waiting_items(spark):
    base = dt.datetime(2024, 3, 1)
    items = spark.createDataFrame(
        [(1, base, base, "RED", "RECTANGLE"),
         (2, base + dt.timedelta(hours=2), base, "RED", "RECTANGLE")], SHAPE_ITEMS)
    rules = spark.createDataFrame([("x", "RECTANGLE", "TRIANGLE", base - dt.timedelta(hours=1)),
                                   ("x", "TRIANGLE", "RECTANGLE", base + dt.timedelta(hours=1))],
                                  SHAPE_RULES)
    got = [(r.first_item_id, r.second_item_id) for r in shape_ops.rule_matches(items, rules).collect()]
    assert got == [(1, 2)]


def _ride(ride, is_start, t, arrival, lon=-73.98, lat=40.75):
    return (ride, is_start, t, lon, lat, lon + 0.01, lat + 0.01, 1, 100 + ride, 200 + ride, arrival)


def test_long_ride_alerts_cases(spark):
    d = lambda h, m=0, s=0: dt.datetime(2020, 1, 1, h, m, s)
    rows = [_ride(1, True, d(14), d(14)), _ride(1, False, d(16), d(16, 1)),     # exactly 2 h
            _ride(2, True, d(14), d(14)),                                       # no END
            _ride(3, True, d(14, 0, 45), d(14, 2)), _ride(3, False, d(13, 51, 54), d(14)),
            _ride(4, True, d(14, 0, 34), d(14, 1)), _ride(4, False, d(17, 12), d(17, 13)),
            _ride(4, False, d(17, 12), d(18)),                                  # repeated END
            _ride(5, True, d(14, 0, 44), d(14, 1)), _ride(5, False, d(15, 43, 51), d(15, 44)),
            _ride(6, False, d(16, 7, 21), d(16, 8)), _ride(6, True, d(14, 0, 44), d(16, 9)),
            _ride(7, False, d(18), d(18))]                                      # END alone
    got = ride_ops.long_ride_alerts(spark.createDataFrame(rows, TAXI_RIDES)).collect()
    assert sorted((r.ride_id, r.end_time) for r in got) == [(2, None), (4, d(17, 12)), (6, d(16, 7, 21))]


def test_tokens_and_word_counts(spark):
    t = dt.datetime(2024, 3, 1)
    # made-up lines: a plain one, doubled/leading/trailing spaces, only spaces, null
    lines = spark.createDataFrame([(1, t, "a b c a"), (2, t, " x  y  "), (3, t, "   "), (4, t, None)],
                                  TEXT_LINES)
    toks = sorted((r.line_id, r.position, r.token) for r in text_ops.tokenize(lines).collect())
    assert toks == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (1, 3, "a"),
                    (2, 0, ""), (2, 1, "x"), (2, 2, ""), (2, 3, "y")]
    wc = {r.token: (r["count"], r.position_sum)
          for r in text_ops.windowed_word_count(lines.filter("line_id = 1")).collect()}
    assert wc == {"a": (2, 3), "b": (1, 1), "c": (1, 2)}


def test_blocklist_control_wins_ties(spark):
    t = dt.datetime(2024, 3, 1)
    tokens = spark.createDataFrame([(1, 0, "foo", t), (1, 1, "bar", t), (2, 0, "foo", t - dt.timedelta(1))],
                                   "line_id long, position int, token string, ingest_ts timestamp")
    blocked = spark.createDataFrame([("foo", t), ("foo", t + dt.timedelta(1)), ("bar ", t)],
                                    "word string, blocked_at timestamp")
    kept = sorted((r.line_id, r.token) for r in text_ops.drop_blocked(tokens, blocked).collect())
    assert kept == [(1, "bar"), (2, "foo")]


def test_countdown(spark):
    vals = spark.createDataFrame([(i, i) for i in range(0, 11)], "ride_id long, start_value int")
    got = sorted((r.start_value, r.final_value, r.steps) for r in countdown(vals).collect())
    assert got[0] == (0, -1, 1)
    assert got[1:] == [(v, 0, v) for v in range(1, 11)]


def test_window_join_pairs(spark):
    base = 1_671_450_076_048_000  # microseconds
    imps = spark.createDataFrame([(base + o * 1000, 0, 1, 1, 1, 1) for o in (0, 1, 3, 4)], AD_IMPRESSIONS)
    clicks = spark.createDataFrame([(base + o * 1000, 0) for o in range(8)], AD_CLICKS)
    pairs = impression_click_window_join(imps, clicks, 2000)
    got = sorted(((r.impression_ts_us - base) // 1000, (r.click_ts_us - base) // 1000)
                 for r in pairs.collect())
    assert got == [(0, 0), (0, 1), (1, 0), (1, 1), (3, 2), (3, 3), (4, 4), (4, 5)]


def test_ad_log_flags_exact_clicks_only(spark):
    big = 2 ** 63 + 5
    imps = spark.createDataFrame([(10, 2 ** 32 + 1, 1, 1, 1, 1), (20, 7, None, 1, 1, 1),
                                  (20, 7, None, 1, 1, 1), (30, 8, 3, 1, 1, 1)], AD_IMPRESSIONS)
    fb = spark.createDataFrame([(10, 2 ** 32 + 1, Decimal(big), Decimal(1), 1, 1),
                                (20, 7, Decimal(2), Decimal(3), 2, 0)], AD_FEEDBACK)
    clicks = spark.createDataFrame([(10, 2 ** 32 + 1), (10, 2 ** 32 + 1), (21, 7)], AD_CLICKS)
    got = sorted((r.ts_us, r.clicked, r.url_hash) for r in ad_log(imps, fb, clicks).collect())
    assert got == [(10, True, Decimal(big)), (20, False, Decimal(2))]


def test_previous_value_pairs(spark):
    t = dt.datetime(2024, 3, 1)
    items = spark.createDataFrame([(1, t, t, "RED", "one"), (2, t + dt.timedelta(1), t, "RED", "two"),
                                   (3, t, t, "BLUE", None)], SHAPE_ITEMS)
    got = sorted((r.item_id, r.pair) for r in shape_ops.previous_value_pairs(items).collect())
    assert got == [(1, "null-one"), (2, "one-two"), (3, "null-null")]
