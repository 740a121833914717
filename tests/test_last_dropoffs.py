"""The live join of fares with drop-offs against the batch join."""

import datetime as dt
import random

import pytest

from eventide.sources.schemas import TAXI_FARES, TAXI_RIDES
from eventide.streaming.dropoffs import read_last_dropoffs, run_last_dropoffs

NOON, END = dt.datetime(2024, 3, 1, 12), dt.datetime(2100, 1, 1)


def fare(ride, taxi, start, arrival, tip=1.0):
    return (ride, taxi, 1, start, "CARD", tip, 0.0, 9.0, arrival)


def dropoff(ride, taxi, at, arrival, lon=1.0):
    return (ride, False, at, 0.0, 0.0, lon, 2.0, 1, taxi, 1, arrival)


def latest(fares, ends):
    """The expected rows, by a plain search for each ride's current fare."""
    want = {}
    for ride in {f[0] for f in fares}:
        f = max((f for f in fares if f[0] == ride), key=lambda f: (f[8], f[5] is not None, f[5] or 0))
        near = [e for e in ends if e[8] == f[1] and e[0] != ride and e[2] <= f[3]]
        e = max(near, key=lambda e: (e[2], e[0], -e[10].timestamp()), default=None)
        want[ride] = (f[1], f[3], *((e[0], e[2], e[5]) if e else (None,) * 3))
    return want


@pytest.mark.parametrize("ahead", ["fares", "rides"])
def test_either_stream_may_run_ahead(spark, tmp_path, ahead):
    """Six made-up days over three runs, with corrections, repeats and own drop-offs."""
    rng = random.Random(len(ahead))
    minute = lambda n: NOON + dt.timedelta(minutes=n)
    fares, ends = [], []
    for ride in range(120):
        taxi, start = rng.randrange(3), 72 * ride + rng.randrange(50)
        fares.append(fare(ride, taxi, minute(start), minute(start + 5)))
        ends.append(dropoff(ride, taxi, minute(start + rng.choice([0, 20, 90])), minute(start + 95), rng.choice([None, 1.5])))
        if ride % 9 == 0:  # a correction that moves the fare to another taxi, and a second delivery
            fares.append(fare(ride, (taxi + 1) % 3, minute(start), minute(start + 60), None))
            ends.append(ends[-1][:-1] + (minute(start + 99),))
    src = {n: str(tmp_path / n) for n in ("fares", "rides")}
    tables = {"fares": (fares, TAXI_FARES, fare(-1, -1, END, END)), "rides": (ends, TAXI_RIDES, dropoff(-2, -1, END, END))}
    shares = {n: (0.8, 0.9) if n == ahead else (0.2, 0.5) for n in tables}
    for run in range(3):
        for name, (rows, schema, last) in tables.items():
            cuts = [0, *(int(s * len(rows)) for s in shares[name]), len(rows)]
            part = rows[cuts[run]:cuts[run + 1]] + ([last] if run == 2 else [])
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src[name])
        run_last_dropoffs(spark, src["fares"], src["rides"], str(tmp_path / "out"), str(tmp_path / "ckpt"), disorder="3 hours")
        if run == 1:
            assert 0 < read_last_dropoffs(spark, str(tmp_path / "out")).count() < 120
    got = {r.ride_id: (r.taxi_id, r.start_time, r.prev_ride_id, r.prev_end_time, r.prev_end_lon)
           for r in read_last_dropoffs(spark, str(tmp_path / "out")).collect()}
    assert got == latest(fares, ends)
