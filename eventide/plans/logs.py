"""Jobs over text log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import logs as ops
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table, table_files
from eventide.streaming.logs import read_warnings, run_log_job


def _lines(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "log_lines")


def log_severity_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the warnings of a growing log, and its invalid lines to a quarantine
    table; return the warnings."""
    out = work_dir(spark, "log-warnings")
    run_log_job(stream_table(spark, table_files(base_dir, "log_lines"), "log_lines"),
                f"{out}/warnings", f"{out}/quarantine", f"{out}/progress")
    return read_warnings(spark, f"{out}/warnings")


def warning_counts_per_group(spark, base_dir):
    return ops.warning_counts_per_group(_lines(spark, base_dir))


def marker_completeness_audit(spark, base_dir):
    return ops.marker_completeness_audit(_lines(spark, base_dir))


def deadly_event_precursors(spark, base_dir):
    """The warnings in the hour before each DEADLY line."""
    return ops.deadly_event_precursors(_lines(spark, base_dir))


_WARN = """WITH w AS (SELECT log_id, split_part(line, ' ', 2) AS log_group, logged_at FROM log_lines
           WHERE marker_ts IS NULL
             AND line IN ('WARNING ADMIN', 'WARNING EMPLOYEE', 'WARNING USER'))"""

LOG_SEVERITY_FILTER_SQL = _WARN + " SELECT * FROM w"

WARNING_COUNTS_PER_GROUP_SQL = _WARN + """
SELECT log_group, date_trunc('hour', logged_at) AS hour_start, count(*) AS warning_count
FROM w WHERE logged_at IS NOT NULL GROUP BY 1, 2"""

MARKER_COMPLETENESS_AUDIT_SQL = """WITH
c AS (SELECT *, max(marker_ts) OVER (PARTITION BY file_name ORDER BY line_no, log_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cm
      FROM log_lines)
SELECT log_id, file_name, line_no, logged_at, cm AS covering_marker_ts FROM c
WHERE marker_ts IS NULL AND logged_at IS NOT NULL AND cm IS NOT NULL AND logged_at <= cm"""

DEADLY_EVENT_PRECURSORS_SQL = """
WITH e AS (SELECT log_id, file_name, logged_at, split_part(line, ' ', 1) AS severity, split_part(line, ' ', 2) AS log_group
           FROM log_lines WHERE marker_ts IS NULL AND logged_at IS NOT NULL
             AND regexp_full_match(line, '(WARNING|DEADLY) (ADMIN|EMPLOYEE|USER)'))
SELECT d.log_id, d.file_name, d.log_group, d.logged_at, count(w.log_id) AS warning_count, min(w.logged_at) AS first_warning_at
FROM e d LEFT JOIN e w ON w.severity = 'WARNING' AND w.file_name = d.file_name AND w.log_group = d.log_group
     AND w.logged_at < d.logged_at AND w.logged_at > d.logged_at - INTERVAL 1 HOUR
WHERE d.severity = 'DEADLY' GROUP BY ALL"""
