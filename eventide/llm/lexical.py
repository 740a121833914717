"""Ranked lexical search: the best documents for each item of a query set.

Documents are restricted to the terms that occur in the items, and each is
written as a path of its terms from the rarest to the most frequent one.  The
paths of a block of documents form a trie, whose nodes hold the largest term
frequencies and the smallest length factor found below them.  From these every
item gets an upper bound for the documents under a node, and branches that
can't reach its best scores so far are left.  Rare terms come first because
they decide: below a node only more frequent terms follow, so what a branch can
still gain falls quickly.

A task keeps its best documents per item, and these few rows meet in a last
ranking, so the corpus itself is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from eventide.llm.arrow_text import LOWER, append_columns, text_chunks, word_hashes, words
from eventide.llm.components import stored
from eventide.session import prepare

# Bytes between terms: all of ASCII but digits and letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Items searched in one pass over the documents, and documents of one trie, about.
ITEMS, TRIE = 1000, 4096
NO_ID = np.iinfo(np.int64).max


def text_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased terms of some texts, and where each text's begin."""
    for data, ends in text_chunks(column):
        data = LOWER[data]
        starts, stops, first = words(data, ends, BETWEEN)
        yield word_hashes(data, starts, stops), first


def restricted(docs: DataFrame, vocabulary: np.ndarray, key: str, text: str) -> DataFrame:
    """``(id, n_terms, terms, counts)``: how often each document has the terms of a sorted vocabulary."""
    size = len(vocabulary)

    def count(column: pa.Array) -> list[pa.Array]:
        lengths, ends, terms, counts = [], [np.zeros(1, np.int64)], [], []
        for hashes, first in text_terms(column):
            place = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
            hit = vocabulary[place] == hashes
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[hit]
            pairs, n = np.unique(doc * size + place[hit], return_counts=True)
            lengths.append(np.diff(first))
            ends.append(ends[-1][-1] + np.searchsorted(pairs, np.arange(1, len(first)) * size))
            terms.append(pairs % size)
            counts.append(n)
        offsets = pa.array(np.concatenate(ends), pa.int32())
        return [pa.array(np.concatenate([np.zeros(0, np.int64), *lengths]), pa.int64()),
                *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int32()))
                  for x in (terms, counts))]

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    lists = T.ArrayType(T.IntegerType())
    return append_columns(rows, "text", T.StructType([
        T.StructField("n_terms", T.LongType()), T.StructField("terms", lists), T.StructField("counts", lists)]),
        count).drop("text")


def gain(weight: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, in whole numbers."""
    return weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))


@dataclass
class Level:
    """The nodes of a trie at one stretch of depths; entries are their terms, by term."""
    first: np.ndarray      # first document below each node
    parent: np.ndarray
    last: np.ndarray       # most frequent term of the node
    m: np.ndarray          # smallest length factor below it
    docs: np.ndarray       # number of documents that end in it
    begin: np.ndarray      # entries of each term
    node: np.ndarray
    tf: np.ndarray         # largest frequency below the node


class Trie:
    """Documents by their terms, numbered from the rarest to the most frequent one."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, n_terms: int):
        begins = np.concatenate([[0], np.cumsum(sizes)])
        packed = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(ids)), key=lambda i: packed[4 * begins[i]:4 * begins[i + 1]]), np.int64)
        self.ids, self.m, self.sizes = ids[order], m[order], sizes[order]
        self.begins = np.concatenate([[0], np.cumsum(self.sizes)])
        entries = np.repeat(begins[:-1][order] - self.begins[:-1], self.sizes) + np.arange(len(terms))
        self.terms, self.tf, self.n_terms = terms[entries], tf[entries], n_terms
        top = np.zeros(n_terms, np.int64)
        np.maximum.at(top, self.terms, self.tf)
        self.top, self.least_m = top, int(m.min()) if len(m) else 0
        self.levels = list(self._levels())

    def _entries(self, docs: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries of the documents at some depths, and how many each has there."""
        n = np.minimum(self.sizes[docs], high) - low
        ends = np.cumsum(n)
        return np.repeat(self.begins[docs] + low - ends + n, n) + np.arange(n.sum()), n

    def _levels(self) -> Iterator[Level]:
        """Stretches of doubling length: paths are shared near the root, and long ones end soon."""
        before, low, high = np.zeros(1, np.int64), 0, 1
        same = np.ones(len(self.ids), bool)  # as the document before, down to this depth
        while len(docs := np.flatnonzero(self.sizes > low)):
            at, n = self._entries(docs, low, high)
            alike = np.zeros(len(docs), bool)
            if len(docs) > 1:
                follows = (np.diff(docs) == 1) & (n[1:] == n[:-1]) & same[docs[1:]]
                pairs = np.flatnonzero(follows) + 1
                here, m = self._entries(docs[pairs], low, high)
                there, _ = self._entries(docs[pairs - 1], low, high)
                if len(pairs):
                    alike[pairs] = np.logical_and.reduceat(self.terms[here] == self.terms[there], np.cumsum(m) - m)
            same = np.zeros(len(self.ids), bool)
            same[docs] = alike
            fresh = np.flatnonzero(~alike)
            node = np.cumsum(~alike) - 1
            # Documents of a node have the same terms here: each keeps its largest frequency.
            width = n[fresh]
            base = np.cumsum(width) - width
            slot = np.repeat(base[node] - (np.cumsum(n) - n), n) + np.arange(len(at))
            tf = np.zeros(width.sum(), np.int64)
            np.maximum.at(tf, slot, self.tf[at])
            terms, _ = self._entries(docs[fresh], low, high)
            terms = self.terms[terms]
            by_term = np.argsort(terms, kind="stable")
            ended = self.sizes[docs[fresh]] <= high
            yield Level(docs[fresh], np.searchsorted(before, docs[fresh], "right") - 1, terms[base + width - 1],
                        np.minimum.reduceat(self.m[docs], fresh), np.where(ended, np.diff(np.append(fresh, len(docs))), 0),
                        np.searchsorted(terms[by_term], np.arange(self.n_terms + 1)),
                        np.repeat(np.arange(len(fresh)), width)[by_term], tf[by_term])
            before, low, high = docs[fresh], high, high * 2

    def search(self, wanted: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` for the terms wanted, and their scores."""
        rest = np.zeros(self.n_terms + 1, np.int64)
        rest[wanted] = np.where(self.top[wanted] > 0, gain(weights, np.maximum(self.top[wanted], 1), self.least_m), 0)
        rest = np.cumsum(rest[::-1])[::-1]
        so_far, alive, found = np.zeros(1, np.int64), np.ones(1, bool), []
        for level in self.levels:
            spans = [slice(level.begin[t], level.begin[t + 1]) for t in wanted]
            node = np.concatenate([level.node[s] for s in spans])
            weight = np.repeat(weights, [s.stop - s.start for s in spans])
            tf = np.concatenate([level.tf[s] for s in spans])
            go = alive[level.parent]
            use = go[node]
            node, weight, tf = node[use], weight[use], tf[use]
            score = so_far[level.parent]
            np.add.at(score, node, gain(weight, tf, level.m[node]))
            alive = go & (score + rest[level.last + 1] >= least)
            done = np.flatnonzero(alive & (level.docs > 0) & (score >= least))
            n = level.docs[done]
            found.append(np.repeat(level.first[done] - np.cumsum(n) + n, n) + np.arange(n.sum()))
            so_far = score
            if not alive.any():
                break
        docs = np.concatenate([np.zeros(0, np.int64), *found])
        at, n = self._entries(docs, 0, NO_ID)
        weight = np.zeros(self.n_terms, np.int64)
        weight[wanted] = weights
        doc = np.repeat(np.arange(len(docs)), n)
        use = weight[self.terms[at]] > 0
        at, doc, score = at[use], doc[use], np.zeros(len(docs), np.int64)
        np.add.at(score, doc, gain(weight[self.terms[at]], self.tf[at], self.m[docs[doc]]))
        good = score >= least
        return self.ids[docs[good]], score[good]


def _in_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches joined until they have at least some number of rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.concat_batches(held)
            held, n = [], 0
    if n:
        yield pa.concat_batches(held)


def _search_block(docs: DataFrame, items: list, k: int, key: str, text: str) -> DataFrame:
    texts = pa.array([t for _, t in items], pa.string())
    of_items = [hashes[a:b] for hashes, first in text_terms(texts) for a, b in zip(first[:-1], first[1:])]
    vocabulary = np.unique(np.concatenate(of_items))
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item long, id long, score long, item_id long")
    vectors = stored(restricted(docs, vocabulary, key, text).where("n_terms > 0"), "restricted-documents")
    n_docs, length = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    place = np.empty(len(vocabulary), np.int64)  # from the rarest term on
    place[np.argsort(holding, kind="stable")] = np.arange(len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    wanted = []
    for hashes in of_items:
        own, repeats = np.unique(np.searchsorted(vocabulary, hashes), return_counts=True)
        wanted.append((place[own], weights[own] * repeats))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for part in _in_groups(batches, TRIE):
            n = part.column(1).to_numpy()
            sizes = np.diff(part.column(2).offsets.to_numpy()).astype(np.int64)
            ranks, tf = place[part.column(2).flatten().to_numpy()], part.column(3).flatten().to_numpy().astype(np.int64)
            order = np.lexsort((ranks, np.repeat(np.arange(len(sizes)), sizes)))
            ids = part.column(0).fill_null(NO_ID).to_numpy()
            trie = Trie(ids, 75 + 25 * n * n_docs // length, sizes, ranks[order], tf[order], len(vocabulary))
            for i, (terms, weight) in enumerate(wanted):
                ids, scores = top[i]
                least = int(scores[-1]) if len(scores) == k else 1
                more = trie.search(terms, weight, least) if len(terms) else (ids[:0], ids[:0])
                ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                first = np.lexsort((ids, -scores))[:k]
                top[i] = ids[first], scores[first]
        n = [len(ids) for ids, _ in top]
        ids = np.concatenate([x for x, _ in top])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(top)), n)), pa.array(ids, mask=ids == NO_ID),
             pa.array(np.concatenate([x for _, x in top]))], names=["item", "id", "score"])

    found = vectors.select("id", "n_terms", "terms", "counts").mapInArrow(best, "item long, id long, score long")
    names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], "item long, item_id long")
    return found.join(F.broadcast(names), "item")


def search(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: ``(item_id, rank, doc_id, score)``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased.  A rare term counts more than a frequent one,
    repeats of it in a document add less and less, and long documents need more
    of them.  Only scores above 0 rank, ties by the smaller key.  Null and
    empty texts match nothing; rows that repeat a key rank each for
    themselves, and a document without a key ranks behind its ties.  Items are
    taken in blocks of ``ITEMS``, each with one pass over the documents; items
    that repeat a key rank as one query each.
    """
    prepare(docs.sparkSession)
    rows, results = items.select(F.col(item_key).cast("long"), F.col(item_text).cast("string")).toLocalIterator(), []
    while block := [tuple(row) for _, row in zip(range(ITEMS), rows)]:
        best = _search_block(docs, block, k, key, text)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(ranked.select(F.col("item_id").alias(item_key), "rank", F.col("id").alias(key), "score"))
    if not results:
        return docs.sparkSession.createDataFrame([], f"`{item_key}` long, rank int, `{key}` long, score long")
    return reduce(DataFrame.unionAll, results)
