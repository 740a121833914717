"""Incremental, restartable ingest of page-click messages.

A file stream over a folder that keeps receiving message files.  Each
micro-batch decodes its messages and writes the decoded rows and the
undecodable ones to two tables.  Progress (which files were read) is saved
in the checkpoint with every committed batch, so a stopped job resumes
where it left off; each batch writes its own output folder once (see
``sources.output.write_once``), so a batch retried after a failure does
not add its rows a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.messages import decoded_rows, undecoded_rows, with_decoded
from eventide.sources.output import write_once
from eventide.sources.tables import stream_table


def _write_batch(target_dir: str, quarantine_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = with_decoded(batch).persist()
        try:
            write_once(decoded_rows(batch), f"{target_dir}/batch={batch_id}")
            write_once(undecoded_rows(batch), f"{quarantine_dir}/batch={batch_id}")
        finally:
            batch.unpersist()
    return run


def run_ingest(spark: SparkSession, source_dir: str, target_dir: str, quarantine_dir: str,
               checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Load every message file not loaded by an earlier run, then stop."""
    q = (stream_table(spark, source_dir, "click_messages", max_files_per_trigger).writeStream
         .foreachBatch(_write_batch(target_dir, quarantine_dir))
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_loaded(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(target_dir).drop("batch")
