"""Grid paths against exact geometry; approximate aggregates within their
stated error on the test tables."""

import random
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.operators.rides import route_cells
from eventide.plans import ads, rides
from tests.compare import data_dir


def _crosses(x1, y1, x2, y2, x, y):
    """Does the segment between cell centres meet the open square (x, y)?"""
    p = (Fraction(2 * x1 + 1, 2), Fraction(2 * y1 + 1, 2))
    q = (Fraction(2 * x2 + 1, 2), Fraction(2 * y2 + 1, 2))
    # clip the segment to the open square with Liang-Barsky on the closure,
    # then require a positive-length or interior piece
    t0, t1 = Fraction(0), Fraction(1)
    d = (q[0] - p[0], q[1] - p[1])
    for pi, di, lo, hi in ((p[0], d[0], x, x + 1), (p[1], d[1], y, y + 1)):
        if di == 0:
            if not (lo < pi < hi):
                return False
            continue
        a, b = (lo - pi) / di, (hi - pi) / di
        a, b = min(a, b), max(a, b)
        t0, t1 = max(t0, a), min(t1, b)
    if t0 > t1:
        return False
    mid = (t0 + t1) / 2
    u, v = p[0] + d[0] * mid, p[1] + d[1] * mid
    return x < u < x + 1 and y < v < y + 1


def test_route_cells_match_exact_geometry(spark):
    rnd = random.Random(11)
    cases = [(0, 0, 2, 2), (0, 0, 0, 3), (3, 1, 0, 1), (0, 2, 2, 0), (5, 5, 5, 5)]
    cases += [tuple(rnd.randint(0, 12) for _ in range(4)) for _ in range(60)]
    df = spark.createDataFrame(cases, "x1 int, y1 int, x2 int, y2 int")
    got = df.select("x1", "y1", "x2", "y2",
                    route_cells(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("c")).collect()
    for r in got:
        cells = {(c.x, c.y) for c in r.c}
        assert len(cells) == len(r.c)
        want = {(x, y) for x in range(min(r.x1, r.x2), max(r.x1, r.x2) + 1)
                for y in range(min(r.y1, r.y2), max(r.y1, r.y2) + 1)
                if _crosses(r.x1, r.y1, r.x2, r.y2, x, y)}
        assert cells == want, (tuple(r)[:4], sorted(cells ^ want))


def test_route_traffic_counts_start_cells(spark):
    base = data_dir("sf0.01")
    traffic = {r.cell_id: r.ride_count for r in rides.route_cell_traffic(spark, base).collect()}
    density = {r.cell_id: r.ride_count for r in rides.grid_cell_density(spark, base).collect()}
    # every ride crosses its own start cell
    assert all(traffic.get(c, 0) >= n for c, n in density.items())


def test_duration_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    q = {r.day: r for r in rides.approx_ride_duration_quantiles(spark, base).collect()}
    from eventide.operators.rides import completed_durations
    d = (completed_durations(rides._rides(spark, base))
         .select(F.to_date("start_time").alias("day"), "minutes").collect())
    by_day = {}
    for r in d:
        by_day.setdefault(r.day, []).append(r.minutes)
    assert set(by_day) == set(q)
    for day, vals in by_day.items():
        vals.sort()
        n = len(vals)
        assert q[day].ride_count == n
        for p, v in ((0.5, q[day].p50), (0.9, q[day].p90), (0.99, q[day].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (day, p, v)
            lo, hi = p * n - 0.01 * n, p * n + 0.01 * n
            assert any(int(lo) - 1 <= k <= int(hi) + 1 for k in ranks), (day, p, v, ranks, n)


def test_unique_users_within_error(spark):
    base = data_dir("sf0.01")
    got = {(r.campaign_id, r.day): r for r in ads.approx_campaign_unique_users(spark, base).collect()}
    t = pq.read_table(f"{base}/ad_impressions.parquet").to_pandas()
    t = t.drop_duplicates(["ts_us", "random_id"])
    t["day"] = (t["ts_us"] // 86_400_000_000)
    exact = t.groupby(["campaign_id", "day"]).agg(n=("ts_us", "size"), u=("user_id", "nunique"))
    assert len(exact) == len(got)
    bad = 0
    import datetime as dt
    for (c, day), row in exact.iterrows():
        r = got[(c, dt.date(1970, 1, 1) + dt.timedelta(days=int(day)))]
        assert r.impressions == row.n
        err = abs(r.approx_users - row.u)
        assert err <= 0.15 * row.u + 1
        bad += err > 0.05 * row.u + 1
    assert bad <= 0.01 * len(exact)
