import numpy as np
from pyspark.sql import functions as F

from eventide.llm import top_k, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] + [1.0] * 15, 1), (9004, [None] + [1.0] * 15, 1),
       (9005, [1.0] * 16, None), (9006, [], 1), (9007, [1.0, 2.0], 1)]


def clustered(n_groups=40, width=16, seed=1):
    """Groups of one to 150 vectors at many distances, and copies."""
    draw, rows = np.random.default_rng(seed), []
    for g in range(n_groups):
        centre = draw.normal(size=width)
        for _ in range(150 if g == 0 else int(draw.integers(1, 9))):
            rows.append((len(rows), (centre + draw.normal(size=width) * draw.choice([0.0, 0.05, 0.15])).astype("f4").tolist(), g % 3))
    return rows


def test_links_equal_all_pairs(spark):
    rows = clustered()
    got = {r.vec_id: r for r in vector_links.link(spark.createDataFrame(rows + ODD, SCHEMA)).collect()}
    vectors, labels = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    links = (vectors @ vectors.T >= vector_links.THRESHOLD) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    group = np.arange(len(rows))
    while (new := np.where(links | np.eye(len(rows), dtype=bool), group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = new
    found = sum(min(got[i].n_links, n) for i, n in enumerate(links.sum(axis=1)))
    assert found >= 0.99 * links.sum() and all(got[i].n_links <= n for i, n in enumerate(links.sum(axis=1)))
    assert np.mean([got[i].component_id == g for i, g in enumerate(group)]) >= 0.99
    for i, *_ in ODD:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_links_between_groups_larger_than_a_list(spark):
    draw, rows = np.random.default_rng(3), []
    for g in range(3):
        for side in (0.0, 0.17):  # cosine 0.985 between the two halves
            centre = np.eye(32)[2 * g] * np.cos(side) + np.eye(32)[2 * g + 1] * np.sin(side)
            rows += [(len(rows) + i, (centre + draw.normal(size=32) * 0.001).tolist(), 1) for i in range(20 + 40 * g)]
    got = {r.vec_id: r for r in vector_links.link(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = 0
    for n in (40, 120, 200):
        assert {(got[i].n_links, got[i].component_id) for i in range(first, first + n)} == {(n - 1, first)}
        first += n


def test_few_links_in_small_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL", 4)  # cells as narrow as those of a much larger table
    vectors = np.random.default_rng(4).normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    for i in range(0, 24, 2):
        aside = vectors[i + 1] - vectors[i + 1] @ vectors[i] * vectors[i]
        vectors[i + 1] = vectors[i] * 0.981 + aside / np.linalg.norm(aside) * (1 - 0.981 ** 2) ** 0.5
    got = vector_links.link(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA)).where("n_links > 0")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == [(i, 1, i - i % 2) for i in range(24)]


def test_links_of_an_empty_table(spark):
    assert vector_links.link(spark.createDataFrame([], SCHEMA)).count() == 0


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 100)
    rows = clustered(seed=2)
    got = {}
    for r in top_k.search(spark.createDataFrame(rows + rows[:5] + ODD[:1] + ODD[2:4], SCHEMA), F.col("vec_id") % 7 == 0, 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    vectors = np.floor(np.array([r[1] for r in rows], float) * 256).astype(int)
    scores = vectors @ vectors.T
    for i in range(0, len(rows), 7):
        best = [j for j in np.lexsort((np.arange(len(rows)), -scores[i])) if j != i][:5]
        assert sorted(got[i]) == [(n + 1, j, scores[i, j]) for n, j in enumerate(best)]
    assert set(got) == set(range(0, len(rows), 7))


def test_top_k_with_few_rows(spark):
    one = spark.createDataFrame([(0, [1.0, -1.0], 1), (1, [-3.0, 2.0], 1), (2, [5.0], 1)], SCHEMA)
    got = top_k.search(one, F.col("vec_id") == 0, 5).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, 1, 1, -5 * 256 * 256)]
    assert top_k.search(one.limit(0), F.lit(True), 5).count() == 0
