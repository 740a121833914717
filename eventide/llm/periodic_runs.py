"""Runs of words that repeat with a fixed period, as in looping or padded text.

A diagonal of lag q holds the words that equal the one q places before them.
The scan goes through a text once per scale of q and lets earlier occurrences
of a word lengthen the diagonals of their lags; a diagonal that ends long
enough is a run.  Only few diagonals are ever open: a word is looked up
together with the words that follow it, as many as a run of that scale must
repeat, and then its nearest earlier occurrence has the run's own period.  So
text made of one word, which has matches on every lag, costs no more than any
other, and words that no run can contain are left out after the first lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from eventide.llm.arrow_text import append_columns, mix, text_chunks, word_hashes, words

# A run has at least LEAST words and REPEATS periods.
LEAST, REPEATS = 24, 3
# Every run repeats at least this many words at its lag.
MATCH = 16

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def _earlier(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place how far back the same key was last seen, 0 if never."""
    order = np.argsort(keys, kind="stable")
    lag = np.zeros(len(places), np.int64)
    same = keys[order[1:]] == keys[order[:-1]]
    lag[order[1:][same]] = (places[order[1:]] - places[order[:-1]])[same]
    return lag


def find_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The runs of some texts as rows ``(start, length, period)``, ordered.

    ``hashes`` are the words of all texts, ``first[i]`` is the first word of
    text i; starts count from the first word of all.
    """
    n, text = len(hashes), np.repeat(np.arange(len(first) - 1), np.diff(first))
    until = first[1:][text]
    grams, size, places = mix(hashes + text.astype(np.uint64)), 1, np.arange(n)
    while size < MATCH:
        grams = mix(grams[:-size] * np.uint64(3) + grams[size:]) if len(grams) > size else grams[:0]
        size *= 2
    places = places[:len(grams)]
    places = places[places + MATCH <= until[:len(grams)]]
    seen, which, counts = np.unique(grams[places], return_inverse=True, return_counts=True)
    places = places[counts[which] > 1]
    keys = grams[places]
    # The key of each place for the words from there on; 0 where it is not needed.
    table = np.zeros(n, np.uint64)

    found = []
    while len(places):
        lag = _earlier(keys, places)
        # Periods of half the looked-up words up to all of them; the smallest scale takes all below too.
        fits = (lag > (size // 2 if size > MATCH else 0)) & (lag <= size)
        at, own = places[fits], lag[fits]
        if len(at):
            begins = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(own) != 0)))
            ends = np.append(begins[1:], len(at)) - 1
            start, period = at[begins] - own[begins], own[begins]
            length = at[ends] + size - start
            long_enough = length >= np.maximum(LEAST, REPEATS * period)
            found.append(np.stack([start, length, period], axis=1)[long_enough])
        # Twice as many words can only be repeated where both halves are.
        table[places] = keys
        known = np.zeros(n + 1, bool)
        known[places] = True
        places = places[(places + 2 * size <= until[places]) & known[np.minimum(places + size, n)]]
        keys = mix(table[places] * np.uint64(3) + table[np.minimum(places + size, n - 1)])
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scan(column: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The runs of each text, and the texts without the words that repeat a run's first period."""
    for data, ends in text_chunks(column):
        starts, stops, first = words(data, ends)
        runs = find_runs(word_hashes(data, starts, stops), first)
        text = np.searchsorted(first, runs[:, 0], "right") - 1
        offsets = np.searchsorted(text, np.arange(len(ends)))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(
                pa.schema([(c, pa.int64()) for c in RUN.fieldNames()]))))

        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        # Bytes of kept words, each with one space behind it but for the last of a text.
        last = np.append(np.diff(np.searchsorted(first, kept, "right")) != 0, True)[:len(kept)]
        edge = np.zeros(len(data) + 2, np.int64)
        edge[starts[kept]] += 1
        edge[stops[kept] + ~last] -= 1
        inside = np.cumsum(edge)[:len(data)] > 0
        out = data.copy()
        out[stops[kept[~last]]] = ord(" ")
        at = np.append(0, np.cumsum(inside))[ends]
        texts = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(out[inside]))
        yield lists, texts


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with their ``runs`` and the ``collapsed`` text.

    ``runs`` lists ``(start, length, period)`` in words, by start and period:
    longest stretches in which every word equals the one a period before it,
    under the smallest such period.  ``collapsed`` keeps each run's first
    period and drops what repeats it; its words are joined by one space.  A
    null or empty text has no runs and an empty collapsed text.  Columns of
    ``docs`` with these two names are replaced.
    """
    def read(column: pa.Array) -> list[pa.Array]:
        parts = list(_scan(column)) or [(pa.array([], pa.list_(pa.struct(
            [(c, pa.int64()) for c in RUN.fieldNames()]))), pa.array([], pa.string()))]
        return [pa.concat_arrays([p[i] for p in parts]) for i in (0, 1)]

    return append_columns(docs, text, T.StructType([
        T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]), read)


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, ties to the smallest start and period; null without runs."""
    ranked = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    return F.array_max(ranked)["run"]
