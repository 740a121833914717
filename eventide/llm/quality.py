"""Document quality learned from preferences between pairs.

In the Bradley-Terry model the better of two documents wins with the logistic
probability of their score difference.  Scores are linear in features of the
writing (no word lists, so they hold for any language), and are fitted by
logistic loss on all pairs of a good and a bad document.  A pair's loss depends
on its two scores only, so each document meets the other label as a histogram
of scores, and the work grows with the documents, not with their pairs.  The
threshold is a quantile of the fitted scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from eventide.llm.arrow_text import append_columns, text_chunks, word_hashes, words
from eventide.llm.components import stored

ROUNDS, RIDGE, SETTLED = 25, 1e-3, 1e-4
# Places of the histograms of scores; a score between two of them counts for both in part.
GRID = np.linspace(-30, 30, 1201)
# The score given to the threshold.
THRESHOLD = 0.3

# Kinds of bytes whose shares are features.
KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
         "space": b" ", "line": b"\n\r", "stop": b".!?", "comma": b",;:", "quote": b"'\"()-", "bar": b"|<>{}[]/\\_=+",
         "symbol": b"#$%&*@^~`", "other": bytes(range(128, 256))}
KIND_OF = np.full(256, len(KINDS))
for _no, _of in enumerate(KINDS.values()):
    KIND_OF[list(_of)] = _no


def features(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per text: shares of byte kinds, and lengths and repetition of words."""
    n, sizes = len(ends) - 1, np.maximum(np.diff(ends), 1)
    text_of = np.repeat(np.arange(n), np.diff(ends))
    kinds = np.bincount(text_of * (len(KINDS) + 1) + KIND_OF[data], minlength=n * (len(KINDS) + 1)).reshape(n, -1)
    starts, stops, first = words(data, ends)
    count = np.diff(first)
    word_of, length = np.repeat(np.arange(n), count), stops - starts
    some = np.maximum(count, 1)
    mean = np.bincount(word_of, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(word_of, length.astype(float) ** 2, n) / some - mean ** 2, 0))
    order = np.lexsort((hashes := word_hashes(data, starts, stops), word_of))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (word_of[order][1:] != word_of[order][:-1])
    distinct = np.bincount(word_of[order][new], minlength=n)
    short = np.bincount(word_of, length <= 3, n) / some
    again = (hashes[1:] == hashes[:-1]) & (word_of[1:] == word_of[:-1])
    doubled = np.bincount(word_of[1:], again, n) / some
    return np.column_stack([np.sqrt(kinds / sizes[:, None]), np.log1p(mean), np.log1p(spread), short, doubled,
                            np.log1p(distinct) / np.log1p(some), np.log1p(count) / 10])


@dataclass(frozen=True)
class Model:
    centre: np.ndarray
    weights: np.ndarray  # over features less their centre
    threshold: float  # of the weighted sum


def _features_of(column: pa.Array) -> np.ndarray:
    return np.vstack([features(data, ends) for data, ends in text_chunks(column)])


def _total(rows: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(labels, features)`` over all rows; each task adds up its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                part = of(batch.column(0).to_numpy(zero_copy_only=False) == 1, x)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.ravel().tobytes()]})

    return sum(np.frombuffer(bytes(r.total)) for r in rows.mapInArrow(run, "total binary").collect())


def _histograms(good: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Documents of both labels (bad, good) by score."""
    at = (np.clip(scores, GRID[0], GRID[-1]) - GRID[0]) / (GRID[1] - GRID[0])
    low = np.minimum(at.astype(int), len(GRID) - 2)
    return np.stack([np.bincount(low[m], 1 - (at - low)[m], len(GRID)) + np.bincount(low[m] + 1, (at - low)[m], len(GRID))
                     for m in (~good, good)])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> Model:
    """A model from all labelled documents.

    ``labels`` has ``key`` and a label of 1 (good) or 0; null labels are left
    out.  Where one of the two labels is missing, all documents score alike,
    above the threshold unless all labels are 0.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, label).dropDuplicates()
    # Features are far smaller than texts, so only they are moved to the labels.
    described = append_columns(docs.select(key, text), text,
                               T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))]),
                               lambda column: [pa.array(_features_of(column).tolist(), pa.list_(pa.float64()))]
                               if len(column) else [pa.array([], pa.list_(pa.float64()))])
    rows = stored(described.select(key, "features").join(labels, key).select(label, "features"), "labelled-features")
    width = len(features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])
    sums = _total(rows, lambda good, x: np.stack([np.concatenate([[m.sum()], x[m].sum(0), (x[m] ** 2).sum(0)]) for m in (~good, good)]))
    sums = np.zeros((2, 2 * width + 1)) if np.ndim(sums) == 0 else sums.reshape(2, -1)
    n = sums[:, 0]
    if not n.all():
        return Model(np.zeros(width), np.zeros(width), 1.0 if n[0] else -1.0)
    means, squares = sums[:, 1:width + 1] / n[:, None], sums[:, width + 1:] / n[:, None]
    centre = n @ means / n.sum()
    scale, w = np.sqrt(np.maximum(squares - means ** 2, 0).sum(0)) + 1e-6, np.zeros(width)
    wins = 1 / (1 + np.exp(np.clip(GRID[None, :] - GRID[:, None], -60, 60)))  # of the row's score over the column's

    def count(w: np.ndarray) -> np.ndarray:
        return _total(rows, lambda good, x: _histograms(good, (x - centre) / scale @ w)).reshape(2, -1)

    bends = wins * (1 - wins)
    for _ in range(ROUNDS):  # Newton's method for the logistic loss
        bad, good = count(w) / n[:, None]
        # By score of a bad and of a good document: how far its pairs are lost, on average, and how fast that changes.
        lost, bend = (wins @ good, bad @ wins), (bends @ good, bends @ bad)

        def moments(is_good: np.ndarray, x: np.ndarray, w=w, lost=lost, bend=bend) -> np.ndarray:
            x, out = (x - centre) / scale, []
            for no, own in enumerate((x[~is_good], x[is_good])):
                scores = np.clip(own @ w, GRID[0], GRID[-1])
                bent = own * np.interp(scores, GRID, bend[no])[:, None]
                out.append(np.vstack([np.interp(scores, GRID, lost[no]) @ own, bent.sum(0), bent.T @ own]))
            return np.stack(out)

        (lost_bad, *of_bad), (lost_good, *of_good) = _total(rows, moments).reshape(2, width + 2, width) / n[:, None, None]
        slope = lost_good - lost_bad - RIDGE * w
        # Features of the two documents of a pair are taken as independent here; that only steers the steps.
        cross = np.outer(of_good[0], of_bad[0]) / max(good @ bends @ bad, 1e-12)
        step = np.linalg.solve(np.array(of_good[1:]) + np.array(of_bad[1:]) - cross - cross.T + RIDGE * np.eye(width), slope)
        w = w + step
        if np.abs(step).max() < SETTLED:
            break
    below, share = np.cumsum(count(w).sum(0)) / n.sum(), n[0] / n.sum()
    # The quantile lies between the scores before and behind it, as far as its rank does.
    low, high = GRID[np.minimum(np.searchsorted(below, [share - 1e-9, share + 1e-9]), len(GRID) - 1)]
    return Model(centre, w / scale, float(low + (1 - share) * (high - low)))


def score(docs: DataFrame, model: Model, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text, from 0 to 1.

    Documents at or above ``THRESHOLD`` are predicted to be good.  Null and
    empty texts are scored like a text without words.  A column that has the
    new name is replaced.
    """
    shift = np.log(THRESHOLD / (1 - THRESHOLD))

    def scores(texts: pa.Array) -> list[pa.Array]:
        if not len(texts):
            return [pa.array([], pa.float64())]
        raw = (_features_of(texts) - model.centre) @ model.weights - model.threshold
        return [pa.array(1 / (1 + np.exp(-np.clip(raw + shift, -30, 30))))]

    return append_columns(docs, text, T.StructType([T.StructField(column, T.DoubleType())]), scores)
