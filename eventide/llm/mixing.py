"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Documents are hashed into blocks of about equal size within their source.  A
recipe says how often each source is read: whole passes over its blocks, then
part of another pass.  That gives every source an exact quota of blocks, which
a binary tree divides among the output shards: each node draws how many blocks
of each source go left from the multivariate hypergeometric distribution, as
if all blocks had been shuffled and dealt.  A shard takes the next blocks of
each source's permuted order, so shards are disjoint, and is shuffled by itself.
Every draw is seeded by its place in the tree: reruns agree, and a lost task
recomputes the same shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

# Weights by a source's place in code-point order, repeating; the size of the
# mix relative to its sources; how often a source is read at most.
WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2
# Words of a block and of an output shard, about.  A document counts for some
# words more than it has, so that blocks of empty documents stay small too.
BLOCK_WORDS, SHARD_WORDS, WORDS_PER_DOC = 50_000, 5_000_000, 50
# Blocks whose sizes are added up by one window.
BLOCK_GROUP = 1024
SEED = 11


def n_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            most: float = MOST) -> list[float]:
    """Words to take from each source: ``share`` of all words divided by weight.

    A target above ``most`` times its source's size stops there, and what it
    leaves goes to the others by weight, until none is above.
    """
    own = [weights[i % len(weights)] for i in range(len(sizes))]
    found, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(own[i] for i in open_)
        full = {i for i in open_ if own[i] * unit > most * sizes[i]}
        for i in full or open_:
            found[i] = float(most * sizes[i]) if full else own[i] * unit
        left -= sum(found[i] for i in full)
        open_ = open_ - full if full else set()
    return found


def shard_quotas(quotas: Sequence[int], n_shards: int, shard: int, seed: int = SEED) -> list[tuple[int, int]]:
    """For each source, the first of its block copies in this shard and their number."""
    counts, first = np.array(quotas, np.int64), np.zeros(len(quotas), np.int64)
    total, low, high = int(counts.sum()), 0, n_shards
    until = lambda i: total * i // n_shards
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(counts, until(middle) - until(low), method="marginals")
        if shard < middle:
            counts, high = left, middle
        else:
            counts, first, low = counts - left, first + left, middle
    return list(zip(first.tolist(), counts.tolist()))


@dataclass(frozen=True)
class Mix:
    """Tables that say where the documents of each block go."""

    sources: DataFrame  # source, source_no, source_size, target, n_blocks
    blocks: DataFrame  # source_no, block, draws, partial
    chosen: DataFrame  # source_no, key: documents that a partly read block gives once more
    key: str


def _blocked(docs: DataFrame, sources: DataFrame, key: str) -> DataFrame:
    with_source = docs.join(F.broadcast(sources), docs["source"].eqNullSafe(sources["of_source"])).drop("of_source")
    return with_source.withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), F.col(key)), F.col("n_blocks")))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block that together come closest below what is missing, largest first."""
    left, taken = rows["missing"].iloc[0], []
    units = rows.groupby("key_no", as_index=False)["size"].sum()
    for key, size in units.sort_values(["size", "key_no"], ascending=[False, True]).itertuples(index=False):
        if size <= left:
            left -= size
            taken.append(key)
    return pd.DataFrame({"source_no": rows["source_no"].iloc[0], "key_no": taken})


def plan(sized: DataFrame, key: str = "doc_id") -> Mix:
    """Where each document goes, from rows ``(key, source, size)``.

    Sources are the entries of a recipe: their names and sizes pass through
    the driver, documents and blocks do not.  ``sized`` is read several times
    and should be stored.  A null source is a source of its own.
    """
    spark = sized.sparkSession
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in found]
    aims = targets(sizes)
    n_blocks = [max(1, round((r["size"] + WORDS_PER_DOC * r.docs) / BLOCK_WORDS)) for r in found]
    passes = [min(MOST, int(t / s + 1e-9)) if s else 0 for t, s in zip(aims, sizes)]
    sources = spark.createDataFrame(
        [(r.source, i, s, t, n) for i, (r, s, t, n) in enumerate(zip(found, sizes, aims, n_blocks))],
        "of_source string, source_no int, source_size long, target double, n_blocks long")
    more = spark.createDataFrame([(i, p, max(0.0, t - p * s)) for i, (p, t, s) in enumerate(zip(passes, aims, sizes))],
                                 "source_no int, passes int, more double")

    # Blocks are read in the order of their numbers until ``more`` is reached.
    # Sums over groups of blocks come first, so that no window holds a whole source.
    blocks = (_blocked(sized, sources, key).groupBy("source_no", "block").agg(F.sum("size").alias("size"))
              .withColumn("group", F.floor(F.col("block") / BLOCK_GROUP)))
    groups = blocks.groupBy("source_no", "group").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("source_no", "group", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_no", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    read = (blocks.join(groups, ["source_no", "group"]).join(F.broadcast(more), "source_no")
            .withColumn("missing", F.col("more") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0)))
            .withColumn("partial", (F.col("missing") > 0) & (F.col("missing") < F.col("size")))
            .withColumn("copies", F.col("passes") + (F.col("missing") > 0).cast("int")))
    partial = read.where("partial").select("source_no", "block", "missing")
    in_partial = (_blocked(sized, sources, key).join(partial, ["source_no", "block"])
                  .select("source_no", F.col(key).alias("key_no"), "size", "missing"))
    chosen = in_partial.groupBy("source_no").applyInPandas(
        _fill, f"source_no int, key_no {sized.schema[key].dataType.simpleString()}").withColumnRenamed("key_no", key)

    # Each copy of a block has a number in its source's quota: pass after pass,
    # every pass in another order.
    quota = {r.source_no: r.n for r in read.groupBy("source_no").agg(F.sum("copies").alias("n")).collect()}
    quotas = [quota.get(i, 0) for i in range(len(found))]
    n_shards = max(1, min(sum(quotas), math.ceil(sum(aims) / SHARD_WORDS)))
    copies = read.where("copies > 0").select("source_no", "block", "partial", "passes", F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    place = Window.partitionBy("source_no", "copy", "group").orderBy(F.xxhash64("copy", "block"), "block")
    copies = copies.withColumn("group", F.pmod(F.xxhash64(F.lit(SEED), "copy", "block"), F.lit(max(1, max(n_blocks, default=1) // BLOCK_GROUP))))
    sizes_of = copies.groupBy("source_no", "copy", "group").count()
    ahead = Window.partitionBy("source_no").orderBy("copy", "group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes_of.select("source_no", "copy", "group", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    numbered = (copies.join(starts, ["source_no", "copy", "group"])
                .withColumn("number", F.col("start") + F.row_number().over(place) - 1))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                rows = [(i, shard, first, n) for i, (first, n) in enumerate(shard_quotas(quotas, n_shards, shard)) if n]
                yield pa.RecordBatch.from_pylist([dict(zip(("source_no", "shard", "first", "n"), r)) for r in rows],
                                                 schema=pa.schema([("source_no", pa.int32()), ("shard", pa.int64()),
                                                                   ("first", pa.int64()), ("n", pa.int64())]))

    shards = spark.range(n_shards if sum(quotas) else 0).mapInArrow(dealt, "source_no int, shard long, first long, n long")
    numbers = shards.select("source_no", "shard", F.explode(
        F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("number"))
    draws = (numbered.join(numbers, ["source_no", "number"]).groupBy("source_no", "block")
             .agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("draws"), F.max("partial").alias("partial")))
    return Mix(sources, draws, chosen, key)


def draw(docs: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``draws`` by a plan for them.

    ``draws`` has one ``(copy, shard)`` for each time that the mix takes the
    document; it is empty for documents left out.  Rows that repeat a key are
    taken alike.  Columns of ``docs`` with these three names are replaced.
    """
    # All other columns travel as one, so that their names can't clash with those of the plan.
    kept = docs.drop("source_size", "target", "draws")
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"), mix.key, "source")
    blocked = _blocked(packed, mix.sources, mix.key)
    chosen = mix.chosen.withColumn("chosen", F.lit(True))
    joined = blocked.join(mix.blocks, ["source_no", "block"], "left").join(chosen, ["source_no", mix.key], "left")
    once_less = F.slice("draws", F.lit(1), F.size("draws") - 1)
    draws = F.when(F.col("partial") & F.col("chosen").isNull(), once_less).otherwise(F.col("draws"))
    return joined.withColumn("draws", F.coalesce(draws, F.slice("draws", 1, 0), F.array().cast("array<struct<copy:int,shard:bigint>>"))
                             ).select("row.*", "source_size", "target", "draws")


def shuffled(drawn: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: one row per draw, by ``shard`` and in random order within it.

    A column of ``drawn`` named ``shard`` is replaced.
    """
    draw, place = "draw of the mix", "place in the shard"
    rows = drawn.withColumn(draw, F.explode("draws")).drop("draws")
    rows = rows.withColumn("shard", F.col(draw)["shard"]).withColumn(place, F.xxhash64(F.lit(SEED), F.col(draw)["copy"], F.col(key)))
    return rows.repartition("shard").sortWithinPartitions("shard", place, key).drop(draw, place)
