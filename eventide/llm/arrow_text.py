"""Whole Arrow string columns as byte arrays, for vectorised text features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from eventide.session import prepare

# Bytes and texts taken at once, which bounds the memory of what is computed
# from them; a longer text is taken alone.
CHUNK_BYTES, CHUNK_TEXTS = 1 << 20, 512

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's texts in order as ``(data, ends)``.

    ``data`` holds the bytes of some consecutive texts, ``ends`` where each
    begins and ends: text i is ``data[ends[i]:ends[i + 1]]``.  A null is empty.
    """
    texts = pa.concat_arrays([column.fill_null("").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        yield data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def words(data: np.ndarray, ends: np.ndarray,
          between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes not marked in ``between``, and the first word of each text.

    The last array has one entry more than there are texts, like ``ends``.
    """
    solid = ~between[data]
    edge = np.zeros(len(data) + 1, bool)  # a text ends before this place
    edge[ends] = True
    before = np.concatenate([[False], solid[:-1]]) & ~edge[:-1] if len(data) else solid
    after = np.concatenate([solid[1:], [False]]) & ~edge[1:] if len(data) else solid
    starts = np.flatnonzero(solid & ~before)
    return starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, ends)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    Every 8 bytes of a word are one integer, and each step mixes one of them
    into all words that are long enough.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = mix((ends - starts).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    todo, at = np.arange(len(starts)), starts
    while len(todo):
        left = np.minimum(ends[todo] - at, 8)
        eight = np.zeros(len(todo), np.uint64)
        for i in range(8):
            eight |= np.where(i < left, padded[at + i], 0).astype(np.uint64) << np.uint64(8 * i)
        hashes[todo] = mix(hashes[todo] ^ eight) + np.uint64(0x9E3779B97F4A7C15)
        more = ends[todo] - at > 8
        todo, at = todo[more], at[more] + 8
    return hashes


def append_columns(df: DataFrame, source: str, added: T.StructType, function) -> DataFrame:
    """``df`` with columns that ``function`` makes from the text column ``source``.

    ``function(column)`` returns one Arrow array per field of ``added``.  A
    column of ``df`` that has the name of a new one is replaced.
    """
    prepare(df.sparkSession)
    new = added.fieldNames()
    kept = [c for c in df.columns if c not in new]
    inputs = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{source}`").cast("string").alias("text to read"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], names=[*kept, *new])

    return inputs.mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *added.fields]))
