"""Shared taxis, attribution and the click model against plain computations."""

import datetime as dt
import random

import numpy as np

from eventide.operators.ads import touch_credit
from eventide.operators.click_model import click_probabilities, click_weights
from eventide.operators.shifts import shared_taxi_groups

DAY_US = 24 * 3600 * 1_000_000


def test_long_chains_of_drivers_are_one_group(spark):
    """A chain of 60 drivers in shuffled order, a hub, a driver alone, and the same taxi on another day."""
    rng = random.Random(5)
    chain = rng.sample(range(100, 400), 60)
    uses = [(1, taxi, driver) for i, pair in enumerate(zip(chain, chain[1:])) for taxi, driver in ((i, pair[0]), (i, pair[1]))]
    uses += [(1, 900, driver) for driver in range(500, 520)] + [(1, 901, 7), (2, 900, 7), (2, 0, 501), (2, 900, 7)]
    rows = [(dt.datetime(2024, 3, day), taxi, driver) for day, taxi, driver in uses]
    got = shared_taxi_groups(spark.createDataFrame(rows, "event_time timestamp, taxi_id long, driver_id long"))
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    want = [(first, d, min(chain), 60) for d in chain] + [(first, d, 500, 20) for d in range(500, 520)]
    want += [(first, 7, 7, 1), (second, 7, 7, 1), (second, 501, 501, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_credit_of_one_busy_user(spark):
    """Equal times, the exact edge of the week, an unknown user and a campaign without credit."""
    rng = random.Random(3)
    rows = [(rng.randrange(30) * DAY_US, i, 1, i % 3) for i in range(200)]
    rows += [(0, 900, None, 1), (40 * DAY_US, 901, 2, 7)]
    hits = {(t, i) for t, i, *_ in rows if i % 5 == 0}
    credit = dict.fromkeys((0, 1, 2, 7), 0.0)
    for t, i, user, campaign in rows:
        if (t, i) in hits:
            shared = [r for r in rows if r[2] == user and 0 <= t - r[0] <= 7 * DAY_US] if user else [(t, i, user, campaign)]
            for r in shared:
                credit[r[3]] += 1 / len(shared)
    imps = spark.createDataFrame(rows + rows[:9], "ts_us long, random_id long, user_id long, campaign_id int")
    clicks = spark.createDataFrame(sorted(hits) * 2 + [(1, 0)], "ts_us long, random_id long")
    got = {r.campaign_id: r for r in touch_credit(imps, clicks).collect()}
    assert {c: round(r.credit, 9) for c, r in got.items()} == {c: round(v, 9) for c, v in credit.items()}
    assert got[7].credit == 0 and sum(r.clicked for r in got.values()) == len(hits)


def _log(spark, rows):
    return spark.createDataFrame(rows, "ts_us long, random_id long, campaign_id int, zone_id int, clicked boolean")


def test_click_model_finds_the_minimum(spark):
    """The gradient of the stated loss is zero at the learned weights."""
    rng = random.Random(1)
    rows = [(rng.randrange(10**12), i, rng.randrange(4), rng.randrange(3), rng.random() < 0.1 + 0.2 * (i % 3)) for i in range(3000)]
    weights = click_weights(_log(spark, rows))
    known = {(r.feature, r.value): r.weight for r in weights.collect()}
    got = {r.random_id: r.click_probability for r in click_probabilities(_log(spark, rows), weights).collect()}
    slope = {k: 0.0 if k[0] == "intercept" else 10 * w for k, w in known.items()}
    for t, i, campaign, zone, clicked in rows:
        keys = [("campaign_id", campaign), ("zone_id", zone), ("hour", t // 3_600_000_000 % 24), ("intercept", None)]
        p = 1 / (1 + np.exp(-sum(known[k] for k in keys)))
        assert abs(p - got[i]) < 1e-12
        for k in keys:
            slope[k] += p - clicked
    assert max(map(abs, slope.values())) < 1e-3
    new = click_probabilities(_log(spark, [(0, 1, 99, 99, False)]), weights).first()
    assert abs(new.click_probability - 1 / (1 + np.exp(-known["intercept", None] - known["hour", 0]))) < 1e-12


def test_click_model_without_both_outcomes(spark):
    for flag in (True, False):
        log = _log(spark, [(0, 1, 1, 1, flag), (5, 2, 1, 1, flag)])
        assert {r.click_probability for r in click_probabilities(log, click_weights(log)).collect()} == {float(flag)}
    assert click_weights(_log(spark, [])) is None
