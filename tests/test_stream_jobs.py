"""Streaming jobs against their batch definitions, across stops and restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from eventide.operators.clicks import page_view_counts
from eventide.sources.schemas import CLICK_MESSAGES
from eventide.sources.tables import read_table
from eventide.streaming import clicks as click_stream


def _root():
    return tempfile.mkdtemp(prefix="jobs-")


def _slices(df, col, parts):
    us = F.unix_micros(col)
    qs = df.select(F.percentile_approx(us, [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None] + list(qs) + [None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= us > lo
        if hi is not None:
            cond &= us <= hi
        out.append(df.filter(cond))
    return out


def test_window_counts_of_a_batch_are_read_once(spark, tmp_path, monkeypatch):
    """Windows left open hold every message of theirs, late ones elsewhere and copies included."""
    src, pub, quar, state, ckpt = (str(tmp_path / n) for n in ("src", "pub", "quar", "state", "ckpt"))
    plans, write = [], click_stream.write_once
    monkeypatch.setattr(click_stream, "write_once", lambda df, path, *a: (plans.append((path, df.inputFiles())), write(df, path, *a)))
    # messages made up for the test: second of the minute, page; None has no value at all
    batches = [[(1, "/a"), (16, "/a"), (2, "/a"), (16, "/a"), None], [(17, "/a"), (17, "/b"), (3, "/b")], [None], [(50, "/a"), (18, "/b"), (46, "")]]
    opened = []
    for i, rows in enumerate(batches):
        arrived = [(0, 10 * i + j, dt.datetime(2024, 3, 1, 12, i, j),
                    row and b'{"timestamp": "01-03-2024 10:00:%02d:000", "page": "%s"}' % (row[0], row[1].encode())) for j, row in enumerate(rows)]
        spark.createDataFrame(arrived, CLICK_MESSAGES).coalesce(1).write.parquet(f"{src}/part={i}")
        click_stream.run_page_views(spark, src, pub, quar, state, ckpt)
        left = spark.read.parquet(f"{state}/open/batch={i}").collect()
        opened.append(sorted((r.window_start.second, r.page, r.item_count) for r in left))
    assert opened == [[(15, "/a", 2)], [(15, "/a", 3), (15, "/b", 1)], [(15, "/a", 3), (15, "/b", 1)], [(45, "", 1), (45, "/a", 1)]]
    click_stream.publish_open_windows(spark, pub, state)
    views = sorted((r.window_start.second, r.page, r.view_count) for r in click_stream.read_published(spark, pub).collect())
    assert views == [(0, "/a", 1), (15, "/a", 3), (15, "/b", 1), (45, "", 1), (45, "/a", 1)]
    readers = [path for path, files in plans if any("/counts/batch=0/" in f for f in files)]
    assert readers == [f"{pub}/batch=0"]


def test_a_first_batch_is_published_as_counted(spark, tmp_path, monkeypatch):
    """Its counts have one row per page and window, so nothing is left to add up."""
    pub, plans, write = str(tmp_path / "pub"), {}, click_stream.write_once
    monkeypatch.setattr(click_stream, "write_once", lambda df, path, *a: (plans.update({path: df._jdf.queryExecution().optimizedPlan().toString()}), write(df, path, *a)))
    # messages made up for the test; the last one closes the window of the others
    rows = [(0, i, dt.datetime(2024, 3, 1, 12, 0, i), b'{"timestamp": "01-03-2024 10:00:%02d:000", "page": "/a"}' % s) for i, s in enumerate((1, 2, 2, 40))]
    spark.createDataFrame(rows, CLICK_MESSAGES).write.parquet(f"{tmp_path}/src")
    click_stream.run_page_views(spark, f"{tmp_path}/src", pub, f"{tmp_path}/quar", f"{tmp_path}/state", f"{tmp_path}/ckpt")
    assert [(r.page, r.view_count) for r in click_stream.read_published(spark, pub).collect()] == [("/a", 3)]
    assert "Aggregate" not in plans[f"{pub}/batch=0"]
