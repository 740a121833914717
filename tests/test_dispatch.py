"""The nearest free taxi against a plain loop over all taxis."""

import datetime as dt
import math
import random

import numpy as np

from eventide.operators.dispatch import nearest_free_taxi
from eventide.sources.schemas import TAXI_RIDES

T0 = dt.datetime(2024, 3, 1)
HALF_HOUR = dt.timedelta(minutes=30)


def _event(ride, is_start, minute, start, end, taxi):
    return (ride, is_start, T0 + dt.timedelta(minutes=minute), *start, *end, 1, taxi, taxi, T0)


def _expected(events):
    """Per ride with a START: the nearest free taxi and its distance."""
    found = {}
    for ride, is_start, at, lon, lat, *_ in events:
        if not is_start:
            continue
        latest = {}
        for e in sorted(events, key=lambda e: (e[2], e[1], e[0])):
            if e[2] <= at:
                latest[e[8]] = e
        options = []
        for taxi, e in latest.items():
            if e[1] or at - e[2] > HALF_HOUR or None in (lon, lat, e[5], e[6]):
                continue
            km = 110.25 * math.sqrt((e[6] - lat) ** 2 + ((e[5] - lon) * math.cos(math.radians(lat))) ** 2)
            if km <= 3:
                options.append((km, taxi))
        found[ride] = min(options, default=(None, None))
    return found


def _same(spark, events):
    got = nearest_free_taxi(spark.createDataFrame(events, TAXI_RIDES)).collect()
    want = _expected(events)
    assert len(got) == len(want)
    for r in got:
        km, taxi = want[r.ride_id]
        assert r.free_taxi_id == taxi and (km is None) == (r.distance_km is None), r
        assert km is None or abs(km - r.distance_km) < 1e-9


def test_equals_a_loop_over_all_taxis(spark):
    """Towns at the equator, in the city, near and at a pole; equal times and places; one busy taxi."""
    draw = random.Random(4)
    towns = [(0.0, 0.0), (-73.9, 40.7), (179.99, -60.0), (10.0, 88.8), (-50.0, 89.99)]

    def point():
        lon, lat = draw.choice(towns)
        if draw.random() < 0.05:
            return None, None
        if draw.random() < 0.2:
            return lon, lat
        return tuple(c + draw.uniform(-0.04, 0.04) for c in (lon, lat))

    events = []
    for ride in range(400):
        start, end, taxi, minute = point(), point(), draw.choice([0, 0, *range(1, 40)]), draw.randrange(0, 600, 5)
        if draw.random() < 0.95:
            events.append(_event(ride, True, minute, start, end, taxi))
        if draw.random() < 0.95:
            events.append(_event(ride, False, minute + draw.choice([-5, 0, 5, 10, 30]), start, end, taxi))
    stored = lambda v: None if v is None else float(np.float32(v))
    _same(spark, [(*e[:3], *map(stored, e[3:7]), *e[7:]) for e in events])


def test_edges_of_time(spark):
    """Free from the drop-off itself to half an hour later, but not once the next ride starts."""
    here, far = (0.0, 0.0), (1.0, 1.0)
    drop = _event(1, False, 60, far, here, 7)
    for minute, free in ((59, None), (60, 7), (90, 7), (91, None)):
        events = [drop, _event(2, True, minute, here, far, 8)]
        assert _expected(events)[2][1] == free
        _same(spark, events)
    _same(spark, [drop, _event(3, True, 60, here, far, 7), _event(2, True, 60, here, far, 8)])


def test_no_rides(spark):
    assert nearest_free_taxi(spark.createDataFrame([], TAXI_RIDES)).count() == 0
