"""Jobs over coloured shape items and the shape pair rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import shapes as ops
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table, table_files, table_path
from eventide.streaming.lateness import read_late, run_side_output
from eventide.streaming.rules import read_pairs, run_rule_matching


def _items(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "shape_items")


def _item_stream(spark, base_dir) -> DataFrame:
    return stream_table(spark, table_files(base_dir, "shape_items"), "shape_items")


def _rules(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "shape_rules")


def window_drop_late(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.window_drop_late(_items(spark, base_dir))


def window_allowed_lateness(spark, base_dir):
    return ops.window_allowed_lateness(_items(spark, base_dir))


def window_revision_history(spark, base_dir):
    return ops.window_revisions(_items(spark, base_dir))


def late_rows_side_output(spark, base_dir):
    """Split the stream of items into window counts and late items; return the
    table of late items."""
    out = work_dir(spark, "late-items")
    run_side_output(ops.coloured(_item_stream(spark, base_dir)), ["color"], ops.arrival_order(), "ts",
                    ops.MINUTE_US, out, f"{out}/checkpoint")
    return read_late(spark, out).select("item_id", "color", "ts", "arrival_ts", "window_start")


def shape_rule_versions(spark, base_dir):
    return ops.rule_versions(_rules(spark, base_dir))


def broadcast_rule_match(spark, base_dir):
    """Match the stream of items by the rules; return the table of pairs."""
    out = work_dir(spark, "rule-pairs")
    run_rule_matching(_item_stream(spark, base_dir), table_path(base_dir, "shape_rules"), out, f"{out}/checkpoint")
    return read_pairs(spark, out)


def previous_value_pairs(spark, base_dir):
    return ops.previous_value_pairs(_items(spark, base_dir))


_CLASSIFIED = """WITH
i AS (SELECT * FROM shape_items WHERE color IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, item_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp,
             CAST(make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS TIMESTAMPTZ) AS window_start
      FROM i),
c AS (SELECT *, window_start + INTERVAL 1 MINUTE AS window_end,
             CASE WHEN mp IS NULL OR mp < window_start + INTERVAL 1 MINUTE THEN 'on_time'
                  WHEN mp < window_start + INTERVAL 2 MINUTE THEN 'late_accepted'
                  ELSE 'dropped' END AS status FROM m)"""

WINDOW_DROP_LATE_SQL = _CLASSIFIED + """
SELECT color, window_start, window_end, count(*) AS item_count FROM c WHERE status = 'on_time'
GROUP BY 1, 2, 3"""

WINDOW_ALLOWED_LATENESS_SQL = _CLASSIFIED + """
SELECT color, window_start, window_end, count(*) AS item_count FROM c WHERE status <> 'dropped'
GROUP BY 1, 2, 3"""

LATE_ROWS_SIDE_OUTPUT_SQL = _CLASSIFIED + """
SELECT item_id, color, ts, arrival_ts, window_start FROM c WHERE status <> 'on_time'"""

WINDOW_REVISION_HISTORY_SQL = _CLASSIFIED + """,
o AS (SELECT color, window_start, count(*) AS n FROM c WHERE status = 'on_time' GROUP BY 1, 2),
l AS (SELECT color, window_start,
             row_number() OVER (PARTITION BY color, window_start ORDER BY arrival_ts, item_id) AS k
      FROM c WHERE status = 'late_accepted')
SELECT color, window_start, 1 AS revision, n AS item_count FROM o
UNION ALL
SELECT l.color, l.window_start, CAST(l.k + CASE WHEN o.n IS NULL THEN 0 ELSE 1 END AS INT),
       coalesce(o.n, 0) + l.k
FROM l LEFT JOIN o USING (color, window_start)"""

SHAPE_RULE_VERSIONS_SQL = """
SELECT rule_name, first_shape, second_shape, valid_from,
       lead(valid_from) OVER (PARTITION BY rule_name ORDER BY valid_from) AS valid_to
FROM shape_rules"""

PREVIOUS_VALUE_PAIRS_SQL = """
SELECT item_id, color,
       coalesce(lag(coalesce(shape, 'null')) OVER (PARTITION BY color ORDER BY ts, item_id), 'null')
         || '-' || coalesce(shape, 'null') AS pair
FROM shape_items WHERE color IS NOT NULL"""

BROADCAST_RULE_MATCH_SQL = """WITH
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY rule_name ORDER BY valid_from) AS valid_to
      FROM shape_rules),
r AS (SELECT i.item_id, i.color, i.ts, v.rule_name, i.shape = v.first_shape AS is_first,
             i.shape = v.second_shape AS is_second
      FROM shape_items i JOIN v ON i.ts >= v.valid_from AND (v.valid_to IS NULL OR i.ts < v.valid_to)
      WHERE i.color IS NOT NULL AND i.shape IS NOT NULL),
n AS (SELECT *, first_value(CASE WHEN is_second THEN item_id END IGNORE NULLS)
                  OVER (PARTITION BY color, rule_name ORDER BY ts, item_id
                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS partner
      FROM r)
SELECT color, rule_name, item_id AS first_item_id, partner AS second_item_id
FROM n WHERE is_first AND partner IS NOT NULL"""
