"""Ordered scans: running values over rows in a given order, skew-safe.

Many event-time questions are prefix questions over an order: "the largest
event time among rows that arrived earlier", "the running tip total of a
driver", "the previous shape of the same colour".  A window function
``partitionBy(key).orderBy(order)`` answers them, but it sends every row of
one key to one task, and a global order (no key) to a single task.

``ordered_scan`` spreads the work instead:

1. the rows are cut into *segments*: ranges of the first order column
   bounded by its approximate quantiles (one aggregation pass with a
   fixed-size sketch).  The bounds are fixed literals, so every use of the
   segment number agrees and a re-run after a lost executor assigns the
   same segments.  Within every key, segments are contiguous ranges of the
   order.  Each segment holds about an equal share of all rows, so a key
   that holds a third of all rows is spread over many segments, never
   gathered into one task;
2. a window inside each ``(segment, key)`` computes the local running value;
3. a small summary per ``(segment, key)`` is scanned across segments to get
   what earlier segments contribute (the carry), and joined back.

With no keys the summary has one row per segment, a bound set by the
partition count, so it is broadcast.  With keys it is at most one row per
key and segment and is joined normally (adaptive execution may still turn
it into a broadcast from its measured size).

Order columns are ascending; express a descending order by negating a
numeric column.  The first order column should be numeric or a time; for
other types every key is a single segment.  Rows tied on all order
columns are in the same segment but their relative order is arbitrary:
callers pass a total order, or a scan whose result does not depend on the
order of ties.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import shuffle_partitions

KINDS = ("max", "min", "sum", "count", "prev", "next", "last")


@dataclass(frozen=True)
class Scan:
    """One running value.

    kind:      max, min, sum, count -- aggregate over the rows before this one
               (and this one if ``inclusive``); count with ``column=None``
               counts rows.
               prev, next -- the value of the row just before or after.
               last       -- the last non-null value before (or at) the row.
    column:    column name or expression the scan reads.
    name:      output column.
    """

    kind: str
    column: str | Column | None
    name: str
    inclusive: bool = False


def _comparable(df: DataFrame, c: Column) -> Column | None:
    """A numeric column that orders like ``c``, or None when there is none
    (timestamps as microseconds, dates as day numbers, booleans as 0/1)."""
    t = df.select(c).schema.fields[0].dataType.typeName()
    if t in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(c)
    if t == "date":
        return F.unix_date(c)
    if t == "boolean":
        return c.cast("int")
    if t in ("byte", "short", "integer", "long", "float", "double") or t.startswith("decimal"):
        return c
    return None


# Quantiles that segment bounds are laid between.
COARSE = 64


def segment_of(df: DataFrame, order: Sequence[Column], segments: int,
               bounds_from: DataFrame | None = None) -> Column:
    """A deterministic segment number (0 .. segments-1), non-decreasing in the
    first order column.

    Up to ``COARSE`` approximate quantiles of that column, from one
    aggregation pass with a sketch of fixed size, become literals of the plan;
    between two of them segments have equal width.  So neither the plan nor
    the sketch grows with the number of segments, and every use of the segment
    number, and every retried task, agrees.  Quantiles follow the density of
    the data, so a hot key or a busy time span is cut into about as many
    segments as its share of the rows.  Rows equal on the first column share a
    segment, which keeps each segment a contiguous range of the order, for
    every key.
    """
    if segments <= 1 or not order:
        return F.lit(0)
    v = _comparable(df, order[0])
    if v is None:
        return F.lit(0)
    v = v.cast("double")
    coarse = min(segments, COARSE)
    probs = [i / coarse for i in range(coarse + 1)]
    source = df if bounds_from is None else bounds_from
    qs = source.select(F.percentile_approx(v, probs, 10_000)).first()[0] or []
    bounds = sorted({float(q) for q in qs if q is not None})
    if len(bounds) < 2:
        return F.lit(0)
    per_range = -(-segments // coarse)

    def within(i: int) -> Column:
        """The segment of a value from bound i up to the next one."""
        share = (v - F.lit(bounds[i])) / F.lit(bounds[i + 1] - bounds[i])
        inner = F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * per_range)
        return F.lit(i * per_range) + F.least(inner, F.lit(per_range - 1)).cast("int")

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return within(lo) if per_range > 1 else F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(v < F.lit(bounds[mid]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return F.coalesce(build(0, len(bounds) - 2), F.lit(0))


def _col(c: str | Column | None) -> Column:
    if c is None:
        return F.lit(1)
    return F.col(c) if isinstance(c, str) else c


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 scans: Sequence[Scan], segments: int | None = None,
                 bounds_from: DataFrame | None = None) -> DataFrame:
    """Add one column per ``Scan`` to ``df``, computed in ``order`` per ``keys``.

    ``bounds_from`` is an optional frame holding the first order column with
    about the same distribution (typically the raw table ``df`` was derived
    from); the segment bounds are then taken from a one-column scan of it
    instead of re-running the plan that produces ``df``.
    """
    for s in scans:
        if s.kind not in KINDS:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = segments or shuffle_partitions(df.sparkSession)
    staged = df.withColumn("_seg", segment_of(df, order_cols, n, bounds_from))

    w = Window.partitionBy("_seg", *keys).orderBy(*order_cols)
    upto = {True: w.rowsBetween(Window.unboundedPreceding, Window.currentRow),
            False: w.rowsBetween(Window.unboundedPreceding, -1)}
    need_edges = any(s.kind in ("prev", "next", "last") for s in scans)

    # 1. Running values inside each (segment, key).
    local = staged
    for i, s in enumerate(scans):
        c = _col(s.column)
        if s.kind == "max":
            e = F.max(c).over(upto[s.inclusive])
        elif s.kind == "min":
            e = F.min(c).over(upto[s.inclusive])
        elif s.kind == "sum":
            e = F.sum(c).over(upto[s.inclusive])
        elif s.kind == "count":
            e = F.count(c).over(upto[s.inclusive])
        elif s.kind == "prev":
            e = F.lag(c, 1).over(w)
        elif s.kind == "next":
            e = F.lead(c, 1).over(w)
        else:
            e = F.last(c, ignorenulls=True).over(upto[s.inclusive])
            local = local.withColumn(f"_li{i}", F.last(c, ignorenulls=True).over(upto[True]))
        local = local.withColumn(f"_in{i}", e)
    if need_edges:
        local = (local.withColumn("_rn", F.row_number().over(w))
                 .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("_seg", *keys))))

    # 2. Summary per (segment, key): what the segment passes to later ones.
    aggs = []
    for i, s in enumerate(scans):
        c = _col(s.column)
        v = f"_sv{i}"
        is_last_row = F.col("_rn") == F.col("_cnt") if need_edges else None
        if s.kind == "max":
            aggs.append(F.max(c).alias(v))
        elif s.kind == "min":
            aggs.append(F.min(c).alias(v))
        elif s.kind == "sum":
            aggs.append(F.sum(c).alias(v))
        elif s.kind == "count":
            aggs.append(F.count(c).alias(v))
        elif s.kind == "prev":
            aggs.append(F.max(F.when(is_last_row, F.struct(c.alias("v")))).alias(v))
        elif s.kind == "next":
            aggs.append(F.max(F.when(F.col("_rn") == 1, F.struct(c.alias("v")))).alias(v))
        else:
            aggs.append(F.max(F.when(is_last_row, F.col(f"_li{i}"))).alias(v))
    summary = local.groupBy("_seg", *keys).agg(*aggs)

    # 3. Carry: scan the small summary across segments of the same key.
    ws = Window.partitionBy(*keys).orderBy("_seg") if keys else Window.orderBy("_seg")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    after = ws.rowsBetween(1, Window.unboundedFollowing)
    carry_cols = []
    for i, s in enumerate(scans):
        v = F.col(f"_sv{i}")
        if s.kind == "max":
            e = F.max(v).over(before)
        elif s.kind == "min":
            e = F.min(v).over(before)
        elif s.kind in ("sum", "count"):
            e = F.sum(v).over(before)
        elif s.kind == "prev":
            e = F.last(v, ignorenulls=True).over(before)
        elif s.kind == "next":
            e = F.first(v, ignorenulls=True).over(after)
        else:
            e = F.last(v, ignorenulls=True).over(before)
        carry_cols.append(e.alias(f"_cv{i}"))
    carry = summary.select(F.col("_seg").alias("_cseg"),
                           *[F.col(k).alias(f"_k_{k}") for k in keys], *carry_cols)

    # 4. Join the carry back to its segment and combine.
    if keys:
        cond = [local["_seg"] == carry["_cseg"]] + [
            local[k].eqNullSafe(carry[f"_k_{k}"]) for k in keys]
        joined = local.join(carry, on=cond, how="left")
    else:
        # One row per segment: bounded by the partition count, safe to broadcast.
        joined = local.join(F.broadcast(carry), local["_seg"] == carry["_cseg"], "left")

    result = joined
    for i, s in enumerate(scans):
        inn, cv = F.col(f"_in{i}"), F.col(f"_cv{i}")
        if s.kind == "max":
            val = F.greatest(cv, inn)
        elif s.kind == "min":
            val = F.least(cv, inn)
        elif s.kind in ("sum", "count"):
            val = F.coalesce(cv, F.lit(0)) + F.coalesce(inn, F.lit(0))
        elif s.kind == "prev":
            val = F.when(F.col("_rn") == 1, cv.getField("v")).otherwise(inn)
        elif s.kind == "next":
            val = F.when(F.col("_rn") == F.col("_cnt"), cv.getField("v")).otherwise(inn)
        else:
            val = F.coalesce(inn, cv)
        result = result.withColumn(s.name, val)
    helpers = {"_seg", "_cseg", "_rn", "_cnt"} | {f"_k_{k}" for k in keys}
    helpers |= {f"_{p}{i}" for i in range(len(scans)) for p in ("in", "cv", "li")}
    return result.drop(*[c for c in result.columns if c in helpers])
