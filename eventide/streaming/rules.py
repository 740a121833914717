"""Streaming rule matching with upserted rules and durable waiting items.

Each micro-batch of items is joined to the rule versions in force (the
rule table is re-read per batch, so upserts reach later batches).  Items may
come up to a stated time behind newer ones; those of the newest such span wait,
as an item between them could still come.  Of the others, each first-shape item pairs
with the next second-shape item of its colour and rule.  Pairs are written per
batch, and so is what waits for the next one, which is how waiting items
survive a restart.  Items that come later still are paired from where they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.shapes import item_roles, pair_with_next_second
from eventide.sources.output import write_once
from eventide.sources.schemas import SHAPE_RULES

WAITING_SCHEMA = "color string, rule_name string, item_id bigint, ts timestamp, " \
                 "is_first boolean, is_second boolean"


def match_batch(spark: SparkSession, items: DataFrame, rules_dir: str, out_dir: str,
                batch_id: int, disorder: str = "0 seconds") -> None:
    def left_by_last_batch(table: str, schema: str) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{out_dir}/{table}/batch={batch_id - 1}")

    newest = f"{out_dir}/newest/batch={batch_id}"
    write_once(left_by_last_batch("newest", "ts timestamp").union(items.select("ts")).agg(F.max("ts").alias("ts")), newest)
    upto = spark.read.parquet(newest).select(F.unix_micros(F.col("ts") - F.expr(f"INTERVAL {disorder}"))).first()[0]
    settled = F.unix_micros("ts") <= F.lit(upto).cast("long")

    rules = spark.read.schema(SHAPE_RULES).parquet(rules_dir)
    roles = left_by_last_batch("waiting", WAITING_SCHEMA).unionByName(item_roles(items, rules)).persist()
    firsts = pair_with_next_second(roles.filter(settled)).persist()
    try:
        write_once(firsts.filter(F.col("partner").isNotNull())
                   .select("color", "rule_name", F.col("item_id").alias("first_item_id"),
                           F.col("partner").alias("second_item_id")),
                   f"{out_dir}/pairs/batch={batch_id}")
        still = (firsts.filter(F.col("partner").isNull())
                 .select("color", "rule_name", "item_id", "ts", F.lit(True).alias("is_first"),
                         F.lit(False).alias("is_second")))
        write_once(still.unionByName(roles.filter(~settled)), f"{out_dir}/waiting/batch={batch_id}")
    finally:
        firsts.unpersist()
        roles.unpersist()


def run_rule_matching(items: DataFrame, rules_dir: str, out_dir: str, checkpoint_dir: str,
                      disorder: str = "0 seconds") -> None:
    spark = items.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        match_batch(spark, batch, rules_dir, out_dir, batch_id, disorder)

    q = (items.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/pairs").drop("batch")
