"""Ordered scans against a brute force, with a hot key, null keys and
values, and several segment counts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, ordered_scan


def _rows(seed=3, n=600):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # a third of the rows on one key, some null keys and values
        k = rnd.choice(["hot"] * 3 + ["b", "c", "d", None, None, "e"])
        v = rnd.randint(-20, 50) if rnd.random() > 0.2 else None
        out.append((k, i, v))
    return out


def _expected(rows, keyed=True):
    groups = defaultdict(list)
    for r in rows:
        groups[r[0] if keyed else 0].append(r)
    exp = {}
    for rs in groups.values():
        rs.sort(key=lambda r: r[1])
        for j, r in enumerate(rs):
            prior = [x[2] for x in rs[:j] if x[2] is not None]
            upto = [x[2] for x in rs[:j + 1] if x[2] is not None]
            exp[r[1]] = (max(prior) if prior else None, sum(upto), j + 1,
                         rs[j - 1][2] if j else None, rs[j + 1][2] if j + 1 < len(rs) else None,
                         prior[-1] if prior else None, min(upto) if upto else None)
    return exp


SCANS = [Scan("max", "v", "mx"), Scan("sum", "v", "s", True), Scan("count", None, "c", True),
         Scan("prev", "v", "p"), Scan("next", "v", "nx"), Scan("last", "v", "l"),
         Scan("min", "v", "mn", True)]


@pytest.mark.parametrize("segments", [1, 3, 7])
@pytest.mark.parametrize("keyed", [True, False])
def test_scan_matches_brute_force(spark, segments, keyed):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = ordered_scan(df, ["k"] if keyed else [], ["o"], SCANS, segments=segments).collect()
    exp = _expected(rows, keyed)
    assert len(out) == len(rows)
    for r in out:
        assert (r.mx, r.s, r.c, r.p, r.nx, r.l, r.mn) == exp[r.o], r


def test_scan_is_stable_across_runs(spark):
    df = spark.createDataFrame(_rows(5, 2000), "k string, o long, v long").repartition(5)
    out = ordered_scan(df, ["k"], ["o"], [Scan("count", None, "c", True)])
    first = sorted(out.collect(), key=repr)
    for _ in range(2):
        assert sorted(out.collect(), key=repr) == first


def test_descending_order_by_negation(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (1, 30)], "k int, t long")
    out = ordered_scan(df, ["k"], [-F.col("t")], [Scan("prev", "t", "later")]).collect()
    assert {r.t: r.later for r in out} == {30: None, 20: 30, 10: 20}


def test_hot_key_spans_many_segments(spark):
    from eventide.operators.scan import segment_of
    # a third of the rows on one key, the rest spread over many keys
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, t long")
    seg = df.withColumn("s", segment_of(df, [F.col("t")], 8))
    per_seg = {r.s: r["count"] for r in seg.filter("k = 'hot'").groupBy("s").count().collect()}
    assert len(per_seg) == 8
    assert max(per_seg.values()) <= 2 * 2000 / 8
    # segments are contiguous ranges of the order within the key
    bounds = seg.filter("k = 'hot'").groupBy("s").agg(F.min("t").alias("lo"), F.max("t").alias("hi")) \
        .orderBy("s").collect()
    assert all(a.hi < b.lo for a, b in zip(bounds, bounds[1:]))


def test_salted_top_n_equals_plain_top_n(spark):
    from eventide.operators.topn import top_n_per_group
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", i, (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    order = [F.col("v").desc(), F.col("id")]
    plain = top_n_per_group(df, ["g"], order, 3)
    salted = top_n_per_group(df, ["g"], order, 3, salt_column="id", salt_buckets=8)
    assert sorted(plain.collect()) == sorted(salted.collect())
