"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its byte n-grams, normalised to length one.
The labelled texts of each language are clustered, as one language can have
several styles, and a text takes the language of the centroid with the
largest cosine.  Texts far from every centroid are flagged as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from eventide.llm.arrow_text import append_columns, text_chunks

UNDETERMINED = "und"
N_FEATURES = 4096
NGRAMS = (1, 2, 3)
# Labelled texts per language that the centroids are fitted on, about; the
# bound keeps the fit the same size for any corpus.
FIT_TEXTS = 1000
CENTROIDS = 4
ROUNDS = 10
# A text is rejected if it is farther from its centroid than all but this
# share of the texts that the centroid was fitted on.
REJECTED_SHARE = 0.001

# Letters and bytes of non-ASCII characters stand for themselves, all else for a space.
LETTERS = np.full(256, ord(" "), np.uint8)
LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[128:] = np.arange(128, 256)


def term_counts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashed n-gram counts, one row per text."""
    n_texts, letters = len(ends) - 1, LETTERS[data].astype(np.uint32)
    text_of = np.repeat(np.arange(n_texts), np.diff(ends))
    counts = np.zeros(n_texts * N_FEATURES, np.int64)
    for n in NGRAMS:
        gram = np.full(max(len(data) - n + 1, 0), n, np.uint32)
        for i in range(n):
            gram = gram * np.uint32(257) + letters[i:i + len(gram)]
        same = text_of[:len(gram)] == text_of[n - 1:]
        slot = (gram * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((text_of[:len(gram)] * N_FEATURES + slot)[same], minlength=len(counts))
    return counts.reshape(n_texts, N_FEATURES)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts).astype(np.float32) * idf)


@dataclass(frozen=True)
class Model:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    radii: np.ndarray  # the least cosine that is not rejected
    idf: np.ndarray


def _cluster(vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart first centroids; each one's least usual cosine."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(n, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(ROUNDS):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.vstack([_unit(vectors[own == i].mean(axis=0)) for i in np.unique(own)])
    near = vectors @ centroids.T
    own = near.argmax(axis=1)
    return centroids, np.array([np.quantile(near[own == i, i], REJECTED_SHARE) if (own == i).any() else 1.0
                                for i in range(len(centroids))])


def _counts_of(column: pa.Array) -> list[pa.Array]:
    packed = [row.astype(np.float32).tobytes() for data, ends in text_chunks(pc.utf8_lower(column))
              for row in term_counts(data, ends)]
    return [pa.array(packed, pa.binary())]


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> Model:
    """Centroids from a sample of rows with a label, drawn by a hash of ``key``.

    Rows without text or label are left out.  Without any row the model knows
    no language and calls every text undetermined.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not sizes:
        return Model([], np.zeros((0, N_FEATURES), np.float32), np.zeros(0), np.ones(N_FEATURES, np.float32))
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, FIT_TEXTS / n))))
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col(label)] * (1 << 20)
    sample = append_columns(rows.where(drawn).select(text, label), text,
                            T.StructType([T.StructField("counts", T.BinaryType())]), _counts_of).select(label, "counts")

    def vectors(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(sorted(table["counts"].to_pylist())), np.float32).reshape(-1, N_FEATURES)

    def frequencies(table: pa.Table) -> pa.Table:
        counts = vectors(table)
        return pa.table({"n": [len(counts)], "df": [(counts > 0).sum(axis=0).tolist()]})

    def centroids(table: pa.Table) -> pa.Table:
        found, radii = _cluster(_tf_idf(vectors(table), idf), CENTROIDS)
        return pa.table({"language": [table[label][0].as_py()] * len(found), "centroid": found.tolist(),
                         "radius": radii.astype(float)})

    seen = sample.groupBy(label).applyInArrow(frequencies, "n long, df array<long>").collect()
    idf = np.log((1 + sum(r.n for r in seen)) / (1 + np.sum([r.df for r in seen], axis=0))).astype(np.float32) + 1
    found = sample.groupBy(label).applyInArrow(
        centroids, "language string, centroid array<double>, radius double").orderBy("language", "centroid").collect()
    return Model([r.language for r in found], np.array([r.centroid for r in found], np.float32),
                 np.array([r.radius for r in found]), idf)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``language``, ``score`` and ``rejected`` of each whole text.

    ``score`` is the cosine with the nearest centroid, from 0 to 1.  A text
    that is null or has no letter is undetermined with score 0 and rejected;
    a rejected text with letters still names its nearest language.  Columns
    that have the new names are replaced.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def nearest(column: pa.Array) -> list[pa.Array]:
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not model.languages:
            lettered = np.zeros(len(column), bool)
        best, score = np.zeros(len(column), int), np.zeros(len(column))
        first = 0
        for data, ends in text_chunks(pc.utf8_lower(column)) if lettered.any() else ():
            near = _tf_idf(term_counts(data, ends), model.idf) @ model.centroids.T
            last = first + len(near)
            best[first:last], score[first:last] = near.argmax(axis=1), near.max(axis=1)
            first = last
        far = score < model.radii[best] if model.languages else ~lettered
        return [pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()),
                pa.array(np.where(lettered, np.clip(score, 0, 1), 0.0)), pa.array(far | ~lettered)]

    return append_columns(docs, text, T.StructType([
        T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType())]), nearest)
