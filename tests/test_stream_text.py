"""Streaming word counts and blocklist filtering against the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from eventide.operators.rides import ride_event_problems, write_validated
from eventide.operators.text import drop_blocked, tokenize, windowed_word_count
from eventide.sources.schemas import BLOCKED_WORDS, TEXT_LINES
from eventide.sources.tables import read_table
from eventide.streaming import text as text_stream
from tests.compare import data_dir


def _paths(*names):
    root = tempfile.mkdtemp(prefix="text-")
    return [os.path.join(root, n) for n in names]


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_word_count_stream(spark):
    lines = read_table(spark, data_dir("sf0.01"), "text_lines")
    src, tgt, ckpt = _paths("src", "tgt", "ckpt")
    for i in range(2):  # windows are cut across the two runs
        lines.filter(F.col("line_id") % 2 == i).write.parquet(f"{src}/part={i}")
        text_stream.run_word_counts(spark.readStream.schema(TEXT_LINES).parquet(src).drop("part"), tgt, ckpt)
    got = text_stream.read_word_counts(spark, tgt)
    assert _sorted(got) == _sorted(windowed_word_count(lines))


def test_blocklist_stream(spark):
    base = data_dir("sf0.01")
    lines = read_table(spark, base, "text_lines")
    blocked = read_table(spark, base, "blocked_words")
    src, ctl, blk, tgt, c1, c2 = _paths("src", "ctl", "blk", "tgt", "c1", "c2")
    blocked.write.parquet(f"{ctl}/part=0")
    text_stream.run_blocklist_load(spark.readStream.schema(BLOCKED_WORDS).parquet(ctl), blk, c1)
    lines.write.parquet(f"{src}/part=0")
    text_stream.run_token_filter(spark.readStream.schema(TEXT_LINES).parquet(src), blk, tgt, c2)
    got = spark.read.parquet(tgt).drop("batch")
    want = drop_blocked(tokenize(lines, ("line_id", "ingest_ts")), blocked) \
        .select("line_id", "position", "token")
    assert _sorted(got) == _sorted(want)


def test_validated_rows_partition_the_input(spark):
    rides = read_table(spark, data_dir("odd"), "taxi_rides")
    clean, quar = _paths("clean", "quar")
    write_validated(rides, clean, quar)
    c = spark.read.parquet(clean)
    q = spark.read.parquet(quar)
    assert q.count() == ride_event_problems(rides).count()
    flagged = q.filter(F.col("reason") != "repeat").select("ride_id", "is_start", "arrival_ts").distinct()
    assert c.join(flagged, ["ride_id", "is_start", "arrival_ts"], "left_semi").count() == 0
    assert c.count() == c.dropDuplicates(["ride_id", "is_start"]).count()


def test_rule_matching_stream_keeps_waiting_items(spark):
    from eventide.operators.shapes import rule_matches
    from eventide.sources.schemas import SHAPE_ITEMS
    from eventide.streaming.rules import read_pairs, run_rule_matching
    from tests.test_stream_jobs import _slices
    base = data_dir("sf0.01")
    items = read_table(spark, base, "shape_items")
    rules = read_table(spark, base, "shape_rules")
    src, rdir, out, ckpt = _paths("items", "rules", "out", "ckpt")
    rules.write.parquet(rdir)
    # items fed in time order, in three runs with a stop between them
    for i, part in enumerate(_slices(items, "ts", 3)):
        part.write.parquet(f"{src}/part={i}")
        run_rule_matching(spark.readStream.schema(SHAPE_ITEMS).parquet(src).drop("part"),
                          rdir, out, ckpt)
    assert _sorted(read_pairs(spark, out)) == _sorted(rule_matches(items, rules))


def test_rule_matching_stream_of_late_items(spark):
    from eventide.operators.shapes import rule_matches
    from eventide.sources.schemas import SHAPE_ITEMS
    from eventide.streaming.rules import read_pairs, run_rule_matching
    from tests.test_stream_jobs import _slices
    items = read_table(spark, data_dir("sf0.01"), "shape_items")
    rules = read_table(spark, data_dir("sf0.01"), "shape_rules")
    src, rdir, out, ckpt = _paths("items", "rules", "out", "ckpt")
    rules.write.parquet(rdir)
    # made-up lateness: every third item comes up to three days behind; an item of the far future ends all waiting
    came = items.withColumn("came", F.expr("ts + make_dt_interval(IF(item_id % 3 = 0, item_id % 4, 0))"))
    end = items.limit(1).withColumns({"ts": F.lit("2100-01-01").cast("timestamp"), "shape": F.lit("none")})
    for i, part in enumerate([*_slices(came, "came", 4), end]):
        part.select(*SHAPE_ITEMS.fieldNames()).write.parquet(f"{src}/part={i}")
        run_rule_matching(spark.readStream.schema(SHAPE_ITEMS).parquet(src).drop("part"), rdir, out, ckpt, disorder="3 days")
        if i == 1:
            assert read_pairs(spark, out).count() > 0
    assert _sorted(read_pairs(spark, out)) == _sorted(rule_matches(items, rules))
