"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  For a block of rows, the index holds one
bitmap per bit of each component: bit r of the bitmap tells that bit of row r.
A query's scores are sums of shifted component slices, added for 64 rows at a
time with bitwise full adders, and are bit slices again.  Walking them from the
most significant slice down keeps the rows that can be among the best k; rows
that tie at the boundary are resolved by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

# Rows of an index block and queries that meet a block at once.
BLOCK_ROWS, QUERY_ROWS = 16_384, 128
SCALE = 256


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def slice_block(rows: pa.Table) -> pa.Table:
    """One index row for the quantised vectors of one block, in the order of their ids."""
    rows = rows.sort_by("vec_id")
    n, width = len(rows), rows["width"][0].as_py()
    values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(n, width)
    low = int(values.min())
    n_bits = max(1, int(values.max() - low).bit_length())
    padded = np.zeros((-n % 64 + n, width), np.int64)
    padded[:n] = values - low
    slices = np.stack([np.packbits(((padded >> b) & 1).astype(np.uint8).T, axis=1, bitorder="little")
                       for b in range(n_bits)], axis=1)
    return pa.table({"width": [width], "block": pa.array([rows["block"][0].as_py()], pa.int64()),
                     "ids": pa.array([rows["vec_id"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                     "low": [low], "slices": pa.array([slices.tobytes()], pa.binary())})


def add_slices(slices: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The inner products with ``query`` as bit slices, less a constant that is returned too.

    A negative weight adds the complement of its component, which is the
    component negated but for a constant.
    """
    width, n_bits, n_words = slices.shape
    both = np.concatenate([slices, ~slices]).reshape(2 * width * n_bits, n_words)
    size = np.abs(query)
    constant = int(np.where(query < 0, size, 0).sum()) * (2 ** n_bits - 1)
    start = (np.arange(width) + np.where(query < 0, width, 0)) * n_bits
    terms: dict[int, list] = {}
    for shift in range(int(size.max()).bit_length()):
        of = start[(size >> shift) & 1 == 1]
        for b in range(n_bits):
            terms.setdefault(shift + b, []).append(both[of + b])
    total, carried, weight = [], [], 0
    while weight in terms or carried:
        column, carried = np.concatenate([*terms.get(weight, []), *carried, np.zeros((0, n_words), np.uint64)]), []
        while len(column) > 1:
            third = len(column) // 3
            if third:
                a, b, c, rest = *(column[i * third:(i + 1) * third] for i in range(3)), column[3 * third:]
                odd = a ^ b
                carried.append((a & b) | (odd & c))
                column = np.concatenate([odd ^ c, rest])
            else:
                carried.append((column[:1] & column[1:]))
                column = column[:1] ^ column[1:]
        total.append(column[0] if len(column) else np.zeros(n_words, np.uint64))
        weight += 1
    return total, constant


def select_top(scores: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """The places of the best k of ``rows`` (a bitmap); the first ones among equals."""
    sure, maybe = np.zeros_like(rows), rows
    for s in reversed(scores):
        better = sure | (maybe & s)
        if np.bitwise_count(better).sum() > k:
            maybe = maybe & s
        else:
            sure, maybe = better, maybe & ~s
    places = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    best = places(sure)
    return np.concatenate([best, places(maybe)[:k - len(best)]])


def _search(row: dict, k: int) -> Iterator[tuple[int, int, int]]:
    ids = np.frombuffer(row["ids"], "<i8")
    n_words = -(-len(ids) // 64)
    slices = np.frombuffer(row["slices"], np.uint64).reshape(row["width"], -1, n_words)
    present = np.packbits(np.arange(n_words * 64) < len(ids), bitorder="little").view(np.uint64)
    for query in row["queries"]:
        vector = np.array(query["vector"], np.int64)
        scores, constant = add_slices(slices, vector)
        others, own = present.copy(), np.searchsorted(ids, query["vec_id"])
        if own < len(ids) and ids[own] == query["vec_id"]:
            others[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        for place in select_top(scores, others, k):
            word, bit = place // 64, np.uint64(place % 64)
            score = sum(int(s[word] >> bit & np.uint64(1)) << i for i, s in enumerate(scores))
            yield query["vec_id"], int(ids[place]), score - constant + row["low"] * int(vector.sum())


def search(vectors: DataFrame, queries: Column, k: int, vector: str = "embedding") -> DataFrame:
    """The k best other rows for each row of ``vectors`` that satisfies ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the integer
    ``score``; the smaller id wins a tie, and fewer rows come back where fewer
    exist.  Rows without an id, and vectors that are null, empty or hold
    something other than finite numbers, take no part; vectors of another
    length are not compared.  Of rows that repeat an id, the smallest vector
    counts.
    """
    rows = (vectors.select("vec_id", quantised(F.col(vector)).alias("vector"))
            .where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("width", F.size("vector").cast("long")))
    n_rows = vectors.count()
    n_blocks, n_chunks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_rows // (50 * QUERY_ROWS)) or 1
    index = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).groupBy("width", "block")
             .applyInArrow(slice_block, "width long, block long, ids binary, low long, slices binary"))
    chunks = (rows.where(queries).withColumn("chunk", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(n_chunks)))
              .groupBy("width", "chunk").agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>"))))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(_search(batch.slice(i, 1).to_pylist()[0], k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[c] for f in found], pa.int64()) for c in range(3)], schema=schema)

    found = chunks.join(index, ["width", "block"]).repartition("block", "chunk").mapInArrow(
        best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
