"""Top rows per group, with salting for groups too large for one task."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    salt_column: str | None = None, salt_buckets: int = 16) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (which must be total).

    When ``salt_column`` is given, each group is first cut into
    ``salt_buckets`` sub-groups by a hash of that column and the top ``n`` of
    every sub-group is kept; only those candidates (at most
    ``n * salt_buckets`` per group) are ranked again.  A hot group is thus
    spread over many tasks before its final, small ranking.
    """
    keys = list(keys)
    src = df
    if salt_column is not None:
        salted = src.withColumn("_salt", F.pmod(F.xxhash64(salt_column), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        src = (salted.withColumn("_r1", F.row_number().over(w1))
               .filter(F.col("_r1") <= n).drop("_r1", "_salt"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return src.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def ranked_top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                 rank_col: str = "rank") -> DataFrame:
    """Like ``top_n_per_group`` but keeps the 1-based rank as a column."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
