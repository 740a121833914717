"""Text-log jobs: parse ``SEVERITY GROUP`` lines, audit marker promises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import floor_time
from eventide.operators.scan import Scan, ordered_scan

# Known severities and groups of a log line, upper case.
SEVERITIES = ["WARNING", "INFORMATIVE", "DEADLY"]
GROUPS = ["ADMIN", "EMPLOYEE", "USER"]
VALID_LINES = [f"{s} {g}" for s in SEVERITIES for g in GROUPS]


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Log events (marker lines skipped) with ``severity``, ``log_group`` and
    ``valid``.  A line is valid only when it is exactly one known severity,
    one space and one known group."""
    events = lines.filter(F.col("marker_ts").isNull())
    valid = F.col("line").isin(VALID_LINES)
    parts = F.split(F.col("line"), " ", 2)
    return (events.withColumn("valid", F.coalesce(valid, F.lit(False)))
            .withColumn("severity", F.when(F.col("valid"), parts[0]))
            .withColumn("log_group", F.when(F.col("valid"), parts[1])))


def warnings(lines: DataFrame) -> DataFrame:
    p = parse_log_lines(lines)
    return p.filter(F.col("valid") & (F.col("severity") == "WARNING")).select(
        "log_id", "log_group", "logged_at")


def invalid_lines(lines: DataFrame) -> DataFrame:
    p = parse_log_lines(lines)
    return p.filter(~F.col("valid")).select("log_id", "line")


def warning_counts_per_group(lines: DataFrame) -> DataFrame:
    w = warnings(lines).filter(F.col("logged_at").isNotNull())
    return (w.groupBy("log_group", floor_time("logged_at", "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("warning_count")))


def marker_completeness_audit(lines: DataFrame) -> DataFrame:
    """Lines logged at or before a time that an earlier marker line of the same
    file had already declared complete."""
    s = ordered_scan(lines, ["file_name"], [F.col("line_no"), F.col("log_id")],
                     [Scan("max", "marker_ts", "covering_marker_ts")])
    late = (F.col("marker_ts").isNull() & F.col("logged_at").isNotNull()
            & F.col("covering_marker_ts").isNotNull()
            & (F.col("logged_at") <= F.col("covering_marker_ts")))
    return s.filter(late).select("log_id", "file_name", "line_no", "logged_at", "covering_marker_ts")


def deadly_event_precursors(lines: DataFrame, before_us: int = 3600 * 1_000_000) -> DataFrame:
    """For each DEADLY line, the warnings of its file and group in the time before it, both ends excluded.

    Their number is the difference of two running counts, at the line and at
    the beginning of that time, so no pair of lines is ever made.
    """
    events = parse_log_lines(lines).where(F.col("valid") & F.col("logged_at").isNotNull()).select(
        "log_id", "file_name", "log_group", "severity", "logged_at", F.unix_micros("logged_at").alias("at"))
    deadly, warned = events.where("severity = 'DEADLY'"), events.where("severity = 'WARNING'")
    group = ["file_name", "log_group"]
    # Of equal times, the end of a range comes before the warnings, its beginning behind them.
    marks = (deadly.withColumn("kind", F.lit(0)).union(warned.withColumn("kind", F.lit(1)))
             .union(deadly.withColumn("at", F.col("at") - before_us).withColumn("kind", F.lit(2))))
    counted = ordered_scan(marks, group, ["at", "kind", "log_id"],
                           [Scan("count", F.when(F.col("kind") == 1, 1), "n", inclusive=True)],
                           bounds_from=lines.select(F.unix_micros("logged_at").alias("at")))
    until = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("n")))
    ranges = (counted.where("kind <> 1").groupBy("log_id", *group, "logged_at")
              .agg(until(2).alias("earlier"), (until(0) - until(2)).alias("warning_count"))
              .withColumn("n", F.when(F.col("warning_count") > 0, F.col("earlier") + 1)))
    nth = counted.where("kind = 1").select(*group, "n", F.col("logged_at").alias("first_warning_at"))
    return ranges.join(nth, [*group, "n"], "left").select("log_id", *group, "logged_at", "warning_count", "first_warning_at")
