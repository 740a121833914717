"""Near-duplicate vectors by NN-descent.

Vectors at or above the threshold link into components.  Every vector keeps a
list of its nearest neighbours so far in its own component, and one of those
outside it.  In each round all vectors that are listed by, or list, the same
vector are compared with one another, as a neighbour's neighbour is likely to
be near, and so are those in the same small cell cut by new random hyperplanes.
Each link found between two components makes them one, whether or not a list
has room for it; members then leave the outer lists, which so never fill up
with known links.  When rounds find no more such links, an audit compares
sampled vectors, with known links and without, with every vector, and the
search goes on from what it finds.
At last the members of each component are compared with all of it, in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.llm.components import connected_components, stored

THRESHOLD = 0.98
# Length of each neighbour list, vectors compared at once, and of a tile of a
# component.
NEIGHBOURS, CELL, TILE = 10, 64, 1024
# The share of pairs at the threshold that all hyperplane trees of a round may
# cut apart: the smaller the cells are beside the table, the more trees it takes.
CUT_APART = 0.05
# Groups of one call of the comparing function, about.
GROUPS_AT_ONCE = 512
# Sampled vectors of the audit, of either kind, and the rounds without a new link before it.
AUDITED, QUIET = 256, 2


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
    largest = np.abs(found).max(axis=1, keepdims=True) if found.size else found
    found = found / largest  # so that squares neither overflow nor vanish
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def valid(vector: Column, label: Column) -> Column:
    """Whether a vector can link: it has a label, finite components and a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cells(rows: DataFrame, seed: int, threshold: float) -> DataFrame:
    """``(cell, node)``: each vector's cell in every tree, small enough for its label's size."""
    sizes = rows.groupBy("label", "width").agg(F.count("*").alias("n"))
    bits = F.greatest(F.ceil(F.log2(F.col("n") / CELL)), F.lit(0)).cast("int")
    sized = rows.join(sizes, ["label", "width"]).select("node", "label", "width", bits.alias("bits"), "vector")

    same_side = 1 - math.acos(max(-1.0, min(threshold, 1.0))) / math.pi  # of one hyperplane, for a pair at the threshold

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                vectors, bits = _matrix(part.column("vector")), part.column("bits").to_numpy()
                together = np.minimum(same_side ** bits, 1 - CUT_APART)
                trees = np.ceil(np.log(CUT_APART) / np.log(1 - together) - 1e-9)
                for tree in range(int(trees.max())):
                    planes = np.random.default_rng([seed, tree, width]).normal(size=(width, 62))
                    sides = (vectors @ planes > 0) & (np.arange(62) < bits[:, None])
                    code = (sides * (1 << np.arange(62))).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("node"), part.column("label").cast(pa.string()), part.column("width"),
                         pa.array(np.full(len(code), tree)), pa.array(code)],
                        names=["node", "label", "width", "tree", "code"]).filter(pa.array(tree < trees))

    cells = sized.mapInArrow(cut, "node long, label string, width int, tree long, code long")
    return cells.select(F.xxhash64(F.lit(seed), "label", "width", "tree", "code").alias("cell"), "node")


def _joined(links: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Components that links make one with a smaller one, above the smallest of these."""
    links, least, before = links | (components[:, None] == components), components, None
    while before is None or (least != before).any():
        least, before = np.where(links, least, np.iinfo(np.int64).max).min(axis=1), least
    return np.unique(np.stack([components, least])[:, least != components], axis=1)


def _compare(rows: DataFrame, groups: DataFrame, lists: DataFrame | None, threshold: float) -> DataFrame:
    """What comparing the members of each group finds, as ``(node, other, near)``.

    These are new neighbours and, with ``near`` null, pairs of components that
    a link makes one.  A group larger than a cell is dealt into several, and
    only neighbours nearer than the farthest of a full list come back.
    """
    sizes = groups.groupBy("cell").agg(F.ceil(F.count("*") / CELL).alias("pieces"))
    dealt = groups.join(sizes, "cell").select("node", F.xxhash64(
        "cell", F.pmod(F.xxhash64("node", "cell"), F.col("pieces"))).alias("cell"))
    n_calls = max(1, rows.count() // GROUPS_AT_ONCE)
    inner = outer = F.lit(-2.0)
    if lists is not None:
        def farthest(of: Column) -> Column:
            return F.when(F.count_if(of) >= NEIGHBOURS, F.min(F.when(of, F.col("near"))))

        rows = rows.join(lists.groupBy("node").agg(farthest(F.col("own")).alias("inner"), farthest(~F.col("own")).alias("outer")), "node", "left")
        inner, outer = F.coalesce("inner", inner), F.coalesce("outer", outer)
    members = dealt.join(rows.select("node", "component", "label", "width", "vector", inner.alias("inner"), outer.alias("outer")), "node")

    def nearest(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("node", "ascending")])
        nodes, cells, components = (table[c].to_numpy() for c in ("node", "cell", "component"))
        labels = np.unique(table["label"].cast(pa.string()).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)[1]
        inner, outer, vectors = table["inner"].to_numpy(), table["outer"].to_numpy(), _matrix(table["vector"])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            near = vectors[a:b] @ vectors[a:b].T
            near[(labels[a:b, None] != labels[a:b]) | (nodes[a:b, None] == nodes[a:b])] = -3
            own = components[a:b, None] == components[a:b]
            if ((near >= threshold) & ~own).any():
                one, other = _joined(near >= threshold, components[a:b])
                found.append((one, other, np.full(len(one), np.nan)))
            for listed, worst in ((own, inner), (~own, outer)):
                new = np.where(listed & (near > worst[a:b, None]), near, -3)
                best = np.argsort(-new, axis=1, kind="stable")[:, :NEIGHBOURS]
                value = np.take_along_axis(new, best, axis=1)
                i, j = np.nonzero(value > -3)
                found.append((nodes[a:b][i], nodes[a:b][best[i, j]], value[i, j]))
        node, other, near = map(np.concatenate, zip(*found))
        return pa.table({"node": node, "other": other, "near": pa.array(near, from_pandas=True)})

    calls = members.withColumn("call", F.pmod(F.xxhash64("cell"), F.lit(n_calls)))
    return calls.groupBy("call", "width").applyInArrow(nearest, "node long, other long, near double")


def _refined(found: DataFrame, components: DataFrame) -> DataFrame:
    """Each vector's lists of nearest neighbours, in its ``own`` component and outside."""
    order = Window.partitionBy("node", "own").orderBy(F.desc("near"), "other")
    named = (found.groupBy("node", "other").agg(F.max("near").alias("near"))
             .join(components, "node").join(components.toDF("other", "component of other"), "other"))
    return stored(named.select("node", "other", "near", (F.col("component") == F.col("component of other")).alias("own"))
                  .withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS).drop("place"), "neighbours")


def _merged(components: DataFrame, pairs: DataFrame) -> DataFrame:
    """``components`` with those of each pair made one."""
    groups = connected_components(components.union(pairs).toDF("a", "b")).withColumnRenamed("component", "least")
    return stored(components.join(groups, "node", "left").select("node", F.coalesce("least", "node").alias("component")), "components")


def _missed(rows: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Pairs of components with a link between a sampled vector of one and any of the other."""
    rows = rows.select("node", "component", F.col("label").cast("string").alias("label"), "width", "vector")
    sampled = {}
    named = F.col("node") == F.col("component")  # true of vectors without known links, and of one in each component
    for kind in (named, ~named):
        for r in rows.where(kind).orderBy(F.xxhash64(F.lit(turn), "node")).limit(AUDITED).collect():
            sampled.setdefault((r.label, r.width), []).append((r.component, r.vector))
    sampled = {key: (np.array([c for c, _ in found]), _matrix(pa.array([v for _, v in found]))) for key, found in sampled.items()}

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, widths = batch.column("label").to_numpy(zero_copy_only=False), batch.column("width").to_numpy()
            found = [np.zeros((2, 0), np.int64)]
            for (label, width), (components, vectors) in sampled.items():
                part = batch.filter(pa.array((labels == label) & (widths == width)))
                if part.num_rows:
                    own = part.column("component").to_numpy()
                    i, j = np.nonzero((_matrix(part.column("vector")) @ vectors.T >= threshold) & (own[:, None] != components))
                    found.append(np.unique(np.stack([own[i], components[j]]), axis=1))
            one, other = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], names=["node", "other"])

    return rows.mapInArrow(seek, "node long, other long")


def _components(rows: DataFrame, threshold: float) -> DataFrame:
    """``(node, component)``: the vectors that links connect, named by the smallest node."""
    components, lists, groups, quiet = rows.select("node", F.col("node").alias("component")), None, _cells(rows, 0, threshold), 0
    for turn in count():
        named = rows.join(components, "node")
        found = stored(_compare(named, groups, lists, threshold), "found")
        pairs = found.where("near is null").select("node", "other")
        quiet = quiet + 1 if turn and pairs.isEmpty() else 0
        if quiet >= QUIET:
            pairs = stored(_missed(named, threshold, turn), "missed")
            if pairs.isEmpty():
                return components
            quiet = 0
        if not pairs.isEmpty():
            components = _merged(components, pairs)
        found = found.where("near is not null")
        lists = _refined(found if lists is None else found.union(lists.drop("own")), components)
        listed = lists.select(F.col("node").alias("cell"), F.col("other").alias("node"))
        around = listed.union(listed.select("node", "cell")).union(rows.select("node", "node")).distinct()
        groups = around.union(_cells(rows, turn + 1, threshold))


def _in_component(table: pa.Table, threshold: float) -> pa.Table:
    """How many rows of the one part each vector of the other links with, and reverse."""
    part, nodes = table["part"].to_numpy(), table["node"].to_numpy()
    vectors, weight = _matrix(table["vector"]), table["copies"].to_numpy()
    low, high = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    links = vectors[low] @ vectors[high].T >= threshold
    if len(low) and part.min() == part.max():
        np.fill_diagonal(links, False)
        return pa.table({"node": nodes[low], "n": links @ weight[high]})
    return pa.table({"node": np.concatenate([nodes[low], nodes[high]]),
                     "n": np.concatenate([links @ weight[high], weight[low] @ links])})


def _counted(rows: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``(node, n)``: the links of each vector that is not alone in its component."""
    parts = components.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    members = (components.join(parts, "component").join(rows, "node")
               .withColumn("parts", F.ceil(F.col("size") / TILE))
               .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    tiles = members.groupBy("component", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    counts = tiles.applyInArrow(lambda t: _in_component(t, threshold), "node long, n long")
    return counts.groupBy("node").agg(F.sum("n").alias("n"))


def link(vectors: DataFrame, threshold: float = THRESHOLD, vector: str = "embedding", label: str = "label") -> DataFrame:
    """The links of each vector with others of its label by cosine.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    rows at or above the threshold), ``component_id`` (the smallest id
    reachable by links) and ``kept`` (whether that is its own).  Equal vectors
    are compared once.  Vectors without a label or direction, or with a
    component that is no finite number, link with nothing, and vectors of
    different length don't link.
    """
    able = valid(F.col(vector), F.col(label))
    same = F.when(able, F.xxhash64(F.col(label), F.col(vector)))
    ids = stored(vectors.select("vec_id", same.alias("node")), "vector-ids")
    rows = stored(vectors.where(able).select(same.alias("node"), "vec_id", F.col(label).alias("label"), F.col(vector).alias("vector"))
                  .groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                                       F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                  .withColumn("width", F.size("vector")), "vectors")
    components = _components(rows, threshold)
    named = rows.select("node", "copies", "first_id").join(components, "node").join(_counted(rows, components, threshold), "node", "left")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(least, "component").select("node", "copies", "component_id", F.coalesce("n", F.lit(0)).alias("n"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(found, "node", "left").select(
        "vec_id", F.coalesce(F.col("n") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
