"""Deduplication: one row per key chosen by an order, as an aggregate.

Choosing the row with a ``max(struct(order..., row))`` aggregate keeps the
work in a hash aggregate with map-side partial aggregation, so a key with
many copies is reduced before the shuffle instead of landing whole in one
task (which a ``row_number`` window would do).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
                 largest: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``rank`` struct is largest (or smallest).

    ``rank`` columns are compared left to right; remaining ties are settled
    by the row itself (columns in table order), so the pick is
    deterministic.  ``columns`` limits the rows to the columns a job needs
    (it must include the keys and the columns ``rank`` reads), so that the
    scan below reads only those.
    """
    keys = list(keys)
    if columns is not None:
        wanted = set(columns) | set(keys)
        df = df.select(*[c for c in df.columns if c in wanted])
    payload = [c for c in df.columns]
    ordered = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)],
                       F.struct(*payload).alias("_row"))
    agg = F.max(ordered) if largest else F.min(ordered)
    return (df.groupBy(*keys).agg(agg.alias("_best"))
            .select(*[F.col("_best._row." + c).alias(c) for c in payload]))


def first_arrival(df: DataFrame, keys: Sequence[str], arrival: str = "arrival_ts",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The earliest-arriving row of each key (copies tied on arrival are equal)."""
    cols = None if columns is None else list(columns) + [arrival]
    return pick_per_key(df, keys, [F.col(arrival)], largest=False, columns=cols)


def current_fares(fares: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current fare of each ride: latest ``arrival_ts``; ties go to the
    larger tip, a null tip losing to any value."""
    cols = None if columns is None else list(columns) + ["arrival_ts", "tip"]
    return pick_per_key(fares, ["ride_id"],
                        [F.col("arrival_ts"), F.col("tip").isNotNull(), F.col("tip")], columns=cols)


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows equal on the key are copies."""
    return df.dropDuplicates(list(keys))
