"""Free-text jobs: tokens with positions, windowed word counts, blocklists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: trailing U+0020 spaces removed, then split at every
    single space; empty tokens (from repeated or leading spaces) are kept.
    Null lines and lines of only spaces give no tokens."""
    trimmed = F.rtrim(F.col("line"))
    src = lines.filter(F.col("line").isNotNull()).withColumn("_t", trimmed).filter(F.col("_t") != "")
    return src.select(*keep, F.posexplode(F.split(F.col("_t"), " ", -1)).alias("position", "token")) \
        .withColumn("position", F.col("position").cast("int"))


def windowed_word_count(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    t = tokenize(lines, ("line_id", "ingest_ts"))
    return (t.groupBy(F.window("ingest_ts", size).alias("w"), "token")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("position").cast("long").alias("position_sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "token", "count", "position_sum"))


def drop_blocked(tokens: DataFrame, blocked: DataFrame, time_col: str = "ingest_ts") -> DataFrame:
    """Drop tokens whose word was blocked at or before the token's time.

    The blocklist is reduced to its earliest block time per word; adaptive
    execution broadcasts it when its measured size allows.
    """
    side = blocked.groupBy("word").agg(F.min("blocked_at").alias("_blocked_at"))
    j = tokens.join(side, tokens["token"] == side["word"], "left")
    keep = F.col("_blocked_at").isNull() | (F.col(time_col) < F.col("_blocked_at"))
    return j.filter(keep).drop("word", "_blocked_at")
