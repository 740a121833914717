"""Keyed first-arrival dedup, the log-folder job and exact late-row
handling, each run in several restarts over arrival-ordered slices."""

import os
import tempfile

from pyspark.sql import functions as F

from eventide.operators import shapes as shape_ops
from eventide.operators.logs import warnings
from eventide.operators.rides import RIDE_COLUMNS
from eventide.sources.schemas import SHAPE_ITEMS
from eventide.sources.tables import read_table
from eventide.streaming import lateness, logs
from tests.compare import data_dir
from tests.test_stream_jobs import _slices


def _paths(*names):
    root = tempfile.mkdtemp(prefix="state-")
    return [os.path.join(root, n) for n in names]


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_log_folder_stream(spark):
    lines = read_table(spark, data_dir("odd"), "log_lines")
    folder, warn, quar, ckpt = _paths("logs", "warn", "quar", "ckpt")
    half = lines.filter(F.col("log_id") % 2 == 0), lines.filter(F.col("log_id") % 2 == 1)
    for part in half:
        logs.write_log_files(part, folder)
        logs.run_log_job(logs.log_files(spark, folder), warn, quar, ckpt)
    assert _sorted(logs.read_warnings(spark, warn)) == _sorted(warnings(lines))
    n_events = lines.filter(F.col("marker_ts").isNull()).count()
    valid = n_events - spark.read.parquet(quar).count()
    assert valid >= warnings(lines).count()


def test_exact_side_output_stream(spark):
    items = read_table(spark, data_dir("sf0.01"), "shape_items")
    src, out, ckpt = _paths("src", "out", "ckpt")
    order = [F.col("arrival_ts"), F.col("item_id")]
    for i, part in enumerate(_slices(items.filter(F.col("color").isNotNull()), "arrival_ts", 3)):
        part.write.parquet(f"{src}/part={i}")
        stream = spark.readStream.schema(SHAPE_ITEMS).parquet(src).drop("part")
        lateness.run_side_output(stream, ["color"], order, "ts", 60_000_000, out, ckpt)
    counts = lateness.read_counts(spark, out, ["color"], 60_000_000)
    want = shape_ops.window_drop_late(items)
    assert _sorted(counts.select("color", "window_start", "window_end", "item_count")) == \
        _sorted(want.select("color", "window_start", "window_end", "item_count"))
    late = lateness.read_late(spark, out).select("item_id")
    assert _sorted(late) == _sorted(shape_ops.late_rows(items).select("item_id"))
