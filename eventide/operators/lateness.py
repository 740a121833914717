"""Event-time progress measured in arrival order.

A streaming engine tracks progress with a watermark: the largest event time
seen so far, minus a tolerated disorder.  Over a stored log the same rule
can be evaluated exactly for every row: ``M`` is the largest event time
among rows that arrived strictly earlier.  ``M`` is a global prefix
maximum, computed by ``ordered_scan`` with range-partitioned segments, so
no step needs all rows in one task.

For a row in window ``[s, e)`` with tolerated disorder ``d`` and allowed
lateness ``L``, and ``w = M - d``:

* on time        -- there is no earlier row, or ``w < e``;
* late accepted  -- ``e <= w < e + L``;
* dropped        -- otherwise.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import bucket_start
from eventide.operators.scan import Scan, ordered_scan

ON_TIME, LATE, DROPPED = "on_time", "late_accepted", "dropped"


def with_prior_max(df: DataFrame, order: Sequence[Column | str], time_col: str,
                   out: str = "max_prior", keys: Sequence[str] = (),
                   bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = largest ``time_col`` among rows strictly earlier in ``order``."""
    return ordered_scan(df, list(keys), order, [Scan("max", time_col, out)], bounds_from=bounds_from)


def with_lateness(df: DataFrame, order: Sequence[Column | str], time_col: str,
                  window_us: int, delay_us: int = 0, allowed_us: int = 0,
                  window_col: str = "window_start", bounds_from: DataFrame | None = None) -> DataFrame:
    """Add the row's window (start and end), ``max_prior`` and ``status``."""
    staged = (df.withColumn(window_col, bucket_start(time_col, window_us))
              .withColumn("window_end", F.timestamp_micros(F.unix_micros(F.col(window_col))
                                                            + F.lit(window_us))))
    m = with_prior_max(staged, order, time_col, bounds_from=bounds_from)
    w_us = F.unix_micros(F.col("max_prior")) - F.lit(delay_us)
    e_us = F.unix_micros(F.col("window_end"))
    status = (F.when(F.col("max_prior").isNull() | (w_us < e_us), F.lit(ON_TIME))
              .when(w_us < e_us + F.lit(allowed_us), F.lit(LATE))
              .otherwise(F.lit(DROPPED)))
    return m.withColumn("status", status)


def revision_history(classified: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     window_col: str = "window_start", bounds_from: DataFrame | None = None) -> DataFrame:
    """Counts emitted per window: the on-time count when the window closes
    (revision 1), then the whole count again after each accepted late row.

    Output: keys, window, revision, item_count.
    """
    keys = list(keys)
    group = keys + [window_col]
    on_time = (classified.filter(F.col("status") == ON_TIME)
               .groupBy(*group).agg(F.count(F.lit(1)).alias("item_count")))
    first = on_time.withColumn("revision", F.lit(1))
    late = classified.filter(F.col("status") == LATE)
    ranked = ordered_scan(late, group, order, [Scan("count", None, "_k", inclusive=True)],
                          bounds_from=bounds_from)
    base = on_time.select(*group, F.col("item_count").alias("_base"))
    later = (ranked.join(base, group, "left")
             .select(*group,
                     (F.col("_k") + F.when(F.col("_base").isNotNull(), 1).otherwise(0))
                     .cast("int").alias("revision"),
                     (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_k")).cast("long")
                     .alias("item_count")))
    return (first.select(*group, F.col("revision").cast("int"), F.col("item_count").cast("long"))
            .unionByName(later))


def out_of_order_rows(df: DataFrame, order: Sequence[Column | str], time_col: str,
                      tolerance_us: int, copy_columns: Sequence[str]) -> DataFrame:
    """Rows whose event time is more than ``tolerance_us`` behind ``M``.

    Rows tied on the whole order are copies and must not see each other, so
    copies are first collapsed into one row with a multiplicity (a partial
    aggregate), scanned, and expanded again at the end.
    """
    collapsed = df.groupBy(*copy_columns).agg(F.count(F.lit(1)).alias("_copies"))
    m = with_prior_max(collapsed, order, time_col, bounds_from=df)
    behind = F.unix_micros(F.col("max_prior")) - F.unix_micros(F.col(time_col))
    late = m.filter(behind > tolerance_us).withColumn("_behind_us", behind)
    return late.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))) \
        .drop("_copy", "_copies")
