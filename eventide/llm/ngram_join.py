"""Jaccard join of documents on word n-grams with prefix trees.

Every document is the set of its word n-grams in one global order, that of
their hashes.  Similar sets have stretches of equal n-grams near their
beginning, so documents with a common path of a few n-grams are brought
together in blocks.  Paths that lie wholly in passages of very many documents
say little and are left out, unless so much of a document is made of such
passages that a similar one might have no other path in common with it.  In a
block the sets are stored in a prefix tree.  A set is compared with the whole tree at once: sets that share a
beginning share their overlap so far, and a branch is left as soon as what
remains of it, or of the probing set, cannot reach the threshold any more.

Only connected groups are asked for, so a set need not be compared with sets
that it is linked with already: a group of thousands of near copies costs
about as much as reading it a few times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from eventide.llm.arrow_text import LOWER, append_columns, mix, text_chunks, word_hashes, words
from eventide.llm.components import connected_components, stored

WORDS = 5
# Documents link when 100 * shared >= SIMILAR * all n-grams of both.
SIMILAR = 80
# N-grams of at least this share of the documents count as very common.  A
# text of n words has at most n, so there are about words / share of them.
COMMON_SHARE = 0.002
# N-grams of a path.  Two sets with a similarity of 0.8 differ so little that
# they always have a fifth of the smaller one's paths in common, less three.
PATH = 4
# Paths are looked for among this many first n-grams, or this part of a set if
# that is more.  Sets that are no longer always have a common path there, longer
# ones do but for less than one case of 10^11 right at the threshold.
FIRST, PART = 128, 4
# Sets of fewer n-grams can be similar without a common path; they are brought
# together by single n-grams.
SHORT = 16
# N-grams of one prefix tree, and levels of it that are taken at once.
TREE_SIZE, LEVELS = 2_000_000, 16
# So many rows of a few numbers each (about 50 MB) may go to every executor.
FEW = 1_000_000


def ngram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as ordered 64-bit hashes.

    A text of fewer words is one n-gram, one without words has none.
    """
    for data, ends in text_chunks(column):
        data = LOWER[data]
        starts, stops, first = words(data, ends)
        hashes = word_hashes(data, starts, stops)
        grams = np.zeros(max(len(hashes) - WORDS + 1, 0), np.uint64)
        for i in range(WORDS):
            grams = mix(grams * np.uint64(3) + hashes[i:i + len(grams)])
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= WORDS:
                own = grams[a:b - WORDS + 1]
            else:
                own = np.zeros(min(b - a, 1), np.uint64)
                for h in hashes[a:b]:
                    own = mix(own * np.uint64(3) + h + np.uint64(b - a))
            yield np.unique(own)


def common_ngrams(docs: DataFrame, text: str) -> np.ndarray:
    """The very common n-grams, sorted.

    Tasks count their own documents and pass on what is common there.  The
    list only keeps blocks small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [*ngram_sets(batch.column(0)), np.zeros(0, np.uint64)]
            grams, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n >= max(3, COMMON_SHARE * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(grams[often].astype(np.int64)), pa.array(n[often])],
                                             names=["gram", "n"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(count, "gram long, n long")
    least = max(20.0, COMMON_SHARE * docs.count() / 2)
    found = counts.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(found.select("gram").toPandas()["gram"].to_numpy(np.int64).astype(np.uint64))


def _set_id(grams: np.ndarray) -> int | None:
    return int(mix(grams).sum(dtype=np.uint64).astype(np.int64)) if len(grams) else None


def signatures(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys that two similar sets have in common."""
    found, first = [], grams[:max(FIRST, len(grams) // PART)]
    if len(grams) < SHORT:
        found.append(mix(grams[:len(grams) - -(-SIMILAR * len(grams) // 100) + 1]))
    if len(grams) >= SHORT * SIMILAR // 100:
        often = np.zeros(len(first), bool)
        if len(common):
            often = common[np.minimum(np.searchsorted(common, first), len(common) - 1)] == first
        paths, own = np.zeros(len(first) - PATH + 1, np.uint64), np.zeros(len(first) - PATH + 1, bool)
        for i in range(PATH):
            paths = mix(paths * np.uint64(3) + first[i:i + len(paths)])
            own |= ~often[i:i + len(paths)]
        if 100 * (np.sum(~own) + 3) >= (100 - SIMILAR) * len(first):
            own[:] = True
        found.append(paths[own])
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def _shared_signatures(ids: list[int | None], signed: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each signature left to the first of some sets that has it, and for each set those it met this way.

    So a passage of very many documents is passed on once for all these sets.
    """
    sizes = [len(s) for s in signed]
    of_set = np.repeat(np.array([i or 0 for i in ids], np.int64), sizes)
    _, first, which = np.unique(np.concatenate([np.zeros(0, np.int64), *signed]), return_index=True, return_inverse=True)
    new = np.zeros(len(of_set), bool)
    new[first] = True
    met = of_set[first][which]
    left, others, at = [], [], 0
    for own, size in zip(signed, sizes):
        here = slice(at, at + size)
        left.append(own[new[here]])
        others.append(np.unique(met[here][met[here] != of_set[here]]))
        at += size
    return left, others


def linked(sets: list[bytes]) -> np.ndarray:
    """For each set the first of those it is connected with by similar sets.

    Sets are sorted big-endian keys as bytes, distinct, and in order.
    """
    arrays = [np.frombuffer(s, ">u8") for s in sets]
    n, sizes = len(arrays), np.array([len(a) for a in arrays])
    _, ids = np.unique(np.concatenate(arrays).astype(np.uint64), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    shared = np.zeros(n, np.int64)  # n-grams at the beginning that the set before has too
    for i in range(1, n):
        m = min(sizes[i - 1], sizes[i])
        differ = ids[begins[i - 1]:begins[i - 1] + m] != ids[begins[i]:begins[i] + m]
        shared[i] = differ.argmax() if differ.any() else m

    # The tree, some levels at a time: a branch is a set that begins like no set before it.
    nowhere, levels, before = int(ids.max()) + 1, [], np.zeros(1, np.int64)
    for low in range(0, int(sizes.max()), LEVELS):
        fresh = np.flatnonzero(shared < low + LEVELS)
        until = np.append(fresh[1:], n)
        longest, shortest = np.maximum.reduceat(sizes, fresh), np.minimum.reduceat(sizes, fresh)
        keep = sizes[fresh] > low
        at, own = fresh[keep], np.full((keep.sum(), LEVELS), nowhere)
        place = begins[at][:, None] + np.arange(low, low + LEVELS)
        inside = place < begins[at + 1][:, None]
        own[inside] = ids[place[inside]]
        last = ids[begins[at] + np.minimum(sizes[at], low + LEVELS) - 1]
        levels.append((at, until[keep], np.searchsorted(before, at, "right") - 1, own, last,
                       longest[keep], shortest[keep], low + LEVELS))
        before = at

    group = np.arange(n)
    present = np.zeros(nowhere + 1, bool)
    for i in range(n):
        away = group != group[i]
        away[:i] = False
        if not away.any():
            continue
        to_do = np.concatenate([[0], np.cumsum(away)])
        probe, size = ids[begins[i]:begins[i + 1]], sizes[i]
        present[probe] = True
        overlap, alive, found = np.zeros(1, np.int64), np.ones(1, bool), []
        for at, until, parent, own, last, longest, shortest, depth in levels:
            go = np.flatnonzero(alive[parent] & (to_do[until] > to_do[at]))
            if not len(go):
                break
            total = overlap[parent[go]] + present[own[go]].sum(axis=1)
            ended = sizes[at[go]] <= depth
            similar = (100 + SIMILAR) * total >= SIMILAR * (size + sizes[at[go]])
            found.append(at[go][ended & similar & away[at[go]]])
            left = size - np.searchsorted(probe, last[go], "right")
            reach = (((100 + SIMILAR) * (total + np.maximum(longest[go] - depth, 0)) >= SIMILAR * (size + longest[go]))
                     & ((100 + SIMILAR) * (total + left) >= SIMILAR * (size + shortest[go])))
            overlap, alive = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
            overlap[go], alive[go] = total, reach & (longest[go] > depth)
        present[probe] = False
        new = np.concatenate(found) if found else []
        if len(new):
            groups = np.append(group[new], group[i])
            group[np.isin(group, groups)] = groups.min()
    return group


def small(rows: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` marked for broadcast if they are few; texts joined with them then stay where they are.

    ``counted`` is a stored table of as many rows.
    """
    return F.broadcast(rows) if (counted or rows).count() <= FEW else rows


def _links(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("grams")
    ids = rows["set_id"].to_numpy()
    single = np.append(True, ids[1:] != ids[:-1])  # rows that repeat a document repeat its set
    ids = ids[single]
    first = linked(rows["grams"].filter(pa.array(single)).to_pylist())
    other = first != np.arange(len(first))
    return pa.table({"a": ids[other], "b": ids[first[other]]})


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents connected by similar n-gram sets.

    Returns for each row the key, ``n_shingles`` (the size of its set) and
    ``component_id`` (the smallest key of its group).  Texts with equal sets
    are compared once.  Null and empty texts and those of white space have no
    n-grams and are groups of their own.
    """
    common = common_ngrams(docs, text)

    def summary(column: pa.Array) -> list[pa.Array]:
        sets = list(ngram_sets(column))
        ids = [_set_id(s) for s in sets]
        left, met = _shared_signatures(ids, [signatures(s, common) for s in sets])
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                pa.array(left, pa.list_(pa.int64())), pa.array(met, pa.list_(pa.int64()))]

    def whole(column: pa.Array) -> list[pa.Array]:
        sets = list(ngram_sets(column))
        return [pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([s.astype(">u8").tobytes() for s in sets], pa.binary())]

    field = T.StructField
    rows = docs.select(F.col(key), F.col(text))
    read = stored(append_columns(rows, text, T.StructType([
        field("n_shingles", T.LongType()), field("set_id", T.LongType()),
        field("signatures", T.ArrayType(T.LongType())), field("met", T.ArrayType(T.LongType()))]), summary).drop(text), "ngram-sets")
    sets = read.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(key).alias("first_key"), F.first("n_shingles").alias("size"))

    # Sets with a common signature, linked to the smallest of them, form blocks.
    signed = read.where("set_id IS NOT NULL").select(F.col("set_id").alias("a"), F.explode("signatures").alias("signature"))
    pairs = (signed.withColumn("b", F.min("a").over(Window.partitionBy("signature"))).where("a <> b").select("a", "b")
             .union(read.select("set_id", F.explode("met"))))
    blocks = connected_components(pairs).toDF("set_id", "block")

    # A block too large for one tree is cut into parts, and every two parts meet.
    members = stored(blocks.join(sets, "set_id"), "block-members")
    parts = members.groupBy("block").agg(F.ceil(F.sum("size") * 2 / TREE_SIZE).alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    placed = members.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    placed = placed.withColumnRenamed("first_key", key).withColumnRenamed("set_id", "of_set")
    texts = rows.join(small(placed, members), key)
    grams = (append_columns(texts, text, T.StructType([field("set_id", T.LongType()), field("grams", T.BinaryType())]), whole)
             .where("set_id = of_set").select("block", "parts", "part", "set_id", "grams"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meeting = (grams.withColumn("other", other).where("parts = 1 OR part <> other")
               .select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "set_id", "grams"))
    links = meeting.groupBy("block", "low", "high").applyInArrow(_links, "a long, b long")

    groups = connected_components(links).toDF("set_id", "group")
    named = sets.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = named.groupBy("group").agg(F.min("first_key").alias("component_id"))
    found = named.join(smallest, "group").select("set_id", "component_id")
    return read.join(found, "set_id", "left").select(
        key, "n_shingles", F.coalesce("component_id", F.col(key)).alias("component_id"))
