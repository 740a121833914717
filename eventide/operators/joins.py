"""Time-bounded joins between two keyed event streams.

All joins here are equi-joins on the key plus a time bucket, so Spark plans
them as shuffle (or broadcast) hash / sort-merge joins; no join compares
every row of a key with every other.  Window joins emit exactly the pairs
their definition asks for: a pair of rows sharing a key and a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _starts(ts_us, size_us: int, slide_us: int):
    """Starts of all windows [s, s + size) with s on the slide grid holding ts."""
    last = ts_us - F.pmod(ts_us, F.lit(slide_us))
    count = (size_us + slide_us - 1) // slide_us
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)),
                       lambda i: last - i * F.lit(slide_us))


def window_join(left: DataFrame, right: DataFrame, key: str, left_us: str, right_us: str,
                size_us: int, slide_us: int | None = None) -> DataFrame:
    """Pairs of rows with equal ``key`` lying in a shared window.

    Times are epoch microseconds.  Tumbling when ``slide_us`` is None; for
    sliding windows a pair is emitted once per window it shares.  Output:
    window_start_us, key, left time, right time, plus the other columns of
    both sides prefixed ``l_`` / ``r_``.
    """
    slide = slide_us or size_us

    def explode_side(df, ts, prefix):
        cols = [F.col(c).alias(prefix + c) for c in df.columns if c != key]
        out = df.select(F.col(key), *cols,
                        F.explode(_starts(F.col(ts), size_us, slide)).alias("window_start_us"))
        # keep only windows that really contain the time
        return out.filter(F.col(prefix + ts) < F.col("window_start_us") + size_us)

    l = explode_side(left, left_us, "l_")
    r = explode_side(right, right_us, "r_")
    return l.join(r, [key, "window_start_us"])


def interval_join(left: DataFrame, right: DataFrame, key: str, left_us: str, right_us: str,
                  lower_us: int, upper_us: int, with_lower: bool = True,
                  with_upper: bool = True) -> DataFrame:
    """Pairs with equal key and ``left + lower <= right <= left + upper``.

    ``with_lower`` and ``with_upper`` tell whether the bounds themselves belong
    to the interval.

    Both sides are cut into time buckets of the interval's width, so each
    join group is a key within a short time span: a key that is hot over the
    whole log still splits into many small groups.
    """
    width = max(upper_us - lower_us, 1)
    lb = left.withColumn("_b", F.floor(F.col(left_us) / width).cast("long"))
    # right row r matches left times in [r - upper, r - lower]
    lo_b = F.floor((F.col(right_us) - upper_us) / width).cast("long")
    hi_b = F.floor((F.col(right_us) - lower_us) / width).cast("long")
    rb = right.withColumn("_b", F.explode(F.sequence(lo_b, hi_b)))
    l = lb.select(*[F.col(c).alias("l_" + c) if c not in (key, "_b") else F.col(c)
                    for c in lb.columns])
    r = rb.select(*[F.col(c).alias("r_" + c) if c not in (key, "_b") else F.col(c)
                    for c in rb.columns])
    j = l.join(r, [key, "_b"])
    # times are whole microseconds
    first, last = lower_us + (not with_lower), upper_us - (not with_upper)
    cond = (F.col("r_" + right_us) - F.col("l_" + left_us)).between(first, last)
    return j.filter(cond).drop("_b")
