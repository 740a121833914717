"""Streaming log job: a folder that keeps receiving log files.

Log records come as JSON lines (``log_files``) or from a growing table.  A micro-batch parses ``SEVERITY GROUP`` lines, writes the
warnings to the warnings table and every invalid line, with its id and raw
text, to a quarantine table, each into a folder named by the batch id and
written once, so a retried batch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.logs import invalid_lines, warnings
from eventide.sources.output import write_once
from eventide.sources.schemas import LOG_LINES


# Timestamps in log records keep microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_log_files(lines: DataFrame, folder: str) -> None:
    """Write log records as JSON-lines files, the folder's file format."""
    lines.write.mode("append").option("timestampFormat", TIME_FORMAT).json(folder)


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's files as a stream of log records."""
    return spark.readStream.schema(LOG_LINES).option("timestampFormat", TIME_FORMAT).json(folder)


def run_log_job(lines: DataFrame, warnings_dir: str, quarantine_dir: str, checkpoint_dir: str) -> None:
    """Process every log file not yet processed, then stop."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_once(warnings(batch), f"{warnings_dir}/batch={batch_id}")
            write_once(invalid_lines(batch), f"{quarantine_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    q = (lines.writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_warnings(spark: SparkSession, warnings_dir: str) -> DataFrame:
    return spark.read.parquet(warnings_dir).drop("batch")
