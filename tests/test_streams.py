"""Streaming jobs: restartable ingest, grouped export, keyed alerts."""

import datetime as dt
import os
import tempfile

from eventide.operators.rides import long_ride_alerts
from eventide.sources.schemas import TAXI_FARES
from eventide.sources.tables import read_table
from eventide.streaming import ingest, sink
from tests.compare import data_dir


def _dirs(*names):
    root = tempfile.mkdtemp(prefix="stream-")
    return [os.path.join(root, n) for n in names]


def test_export_groups_and_idempotent_retry(spark):
    fares = read_table(spark, data_dir("sf0.01"), "taxi_fares")
    src, store, ckpt = _dirs("src", "store", "ckpt")
    fares.write.parquet(src)
    stream = spark.readStream.schema(TAXI_FARES).parquet(src)
    sink.run_export(stream, store, ckpt, threshold=1000)
    out = sink.read_store(spark, store)
    sizes = [r["count"] for r in out.groupBy("batch_id", "group_no").count().collect()]
    assert all(s == 1000 for s in sorted(sizes)[1:]) and sum(sizes) == fares.count()
    # retrying batch 0 rewrites the same groups
    sink.deliver_in_groups(store, 1000)(spark.read.schema(TAXI_FARES).parquet(src), 0)
    again = sink.read_store(spark, store).drop("batch_id", "group_no")
    assert sorted(again.collect(), key=repr) == sorted(fares.collect(), key=repr)
