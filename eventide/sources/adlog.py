"""Comma-separated ad logs with a header: read with declared schemas, write
clicked and unclicked rows as two separate logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from eventide.functions.timecols import from_micros
from eventide.sources.output import exists
from eventide.sources.schemas import AD_CLICKS, AD_FEEDBACK, AD_IMPRESSIONS

LOG_COLUMNS = ["ts_us", "random_id", "user_id", "campaign_id", "group_id", "ad_id",
               "url_hash", "domain_hash", "zone_id", "feedtag"]
RESULT_SCHEMA = StructType(list(AD_IMPRESSIONS.fields) + list(AD_FEEDBACK.fields[2:]))
SCHEMAS = {"impressions": AD_IMPRESSIONS, "feedback": AD_FEEDBACK, "clicks": AD_CLICKS}


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV log, binding columns by position to ``schema``.

    Any row that does not parse fails the job (no silent nulls), and
    unsigned 64-bit hashes are read as ``decimal(20,0)`` so none overflows.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .csv(path))


def read_feedback_log(spark: SparkSession, path: str) -> DataFrame:
    """Feedback log rows with ``event_time`` decoded from microseconds."""
    return read_log(spark, path, AD_FEEDBACK).withColumn("event_time", from_micros("ts_us"))


def write_log(df: DataFrame, path: str) -> None:
    df.write.option("header", True).csv(path)


def write_split_logs(rows: DataFrame, out_dir: str) -> None:
    """Write joined rows as two logs, ``clicked`` and ``unclicked``.

    One pass: the rows are written partitioned by the flag, so each log is
    its own folder and every row lands in exactly one of them.
    """
    (rows.select(*LOG_COLUMNS, F.when(F.col("clicked"), "clicked").otherwise("unclicked")
                 .alias("log"))
     .write.option("header", True).partitionBy("log").csv(out_dir))


def read_split_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType(list(RESULT_SCHEMA.fields))
    parts = []
    for name, flag in (("clicked", True), ("unclicked", False)):
        path = f"{out_dir}/log={name}"
        # the log is absent when no row fell into it
        df = read_log(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)
        parts.append(df.withColumn("clicked", F.lit(flag).cast(BooleanType())))
    return parts[0].unionByName(parts[1])
