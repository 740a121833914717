"""Streaming text jobs: windowed word counts and blocklist filtering.

Word counts window tokens by their line's ingest time.  Each micro-batch adds
its counts to a table, and readers sum them per window and token, so lines may
come in any order and no window waits to be closed.

The blocklist job runs two queries.  The control query appends blocked
words to a blocklist table.  The data query tokenizes each micro-batch of
lines and drops tokens whose word is in the current blocklist with a
block time at or before the token's time (the control row wins a tie).
The blocklist is a table, so blocked words survive restarts; it is
reduced to one row per word before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.text import drop_blocked, tokenize, windowed_word_count
from eventide.sources.output import exists, write_once
from eventide.sources.schemas import BLOCKED_WORDS


def run_word_counts(lines: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(windowed_word_count(batch), f"{target_dir}/batch={batch_id}")

    q = (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_word_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    return (spark.read.parquet(target_dir).groupBy("window_start", "window_end", "token")
            .agg(F.sum("count").alias("count"), F.sum("position_sum").alias("position_sum")))


def run_blocklist_load(control: DataFrame, blocklist_dir: str, checkpoint_dir: str) -> None:
    """Append control rows (blocked words) to the blocklist table."""
    q = (control.writeStream.format("parquet").option("path", blocklist_dir)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def run_token_filter(lines: DataFrame, blocklist_dir: str, target_dir: str,
                     checkpoint_dir: str) -> None:
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if exists(spark, blocklist_dir):
            blocked = spark.read.schema(BLOCKED_WORDS).parquet(blocklist_dir)
        else:
            blocked = spark.createDataFrame([], BLOCKED_WORDS)  # nothing blocked yet
        kept = drop_blocked(tokenize(batch, ("line_id", "ingest_ts")), blocked)
        write_once(kept.select("line_id", "position", "token"), f"{target_dir}/batch={batch_id}")

    q = (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
