import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import lexical, periodic_runs, spot_signatures as spots


def runs_by_hand(words):
    """Every stretch with a smallest period, found by trying all periods."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            shorter = any(all(words[k] == words[k - p] for k in range(start + p, j)) for p in range(1, q))
            if j > i and length >= max(24, 3 * q) and not shorter:
                found.append((start, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts():
    draw, texts = random.Random(1), [None, "", " \n", "a", "a " * 30, "a b " * 12 + "c", "é ü\tx\n" * 40, "a " * 50_000]
    for _ in range(200):
        words = []
        while len(words) < draw.choice([5, 40, 150]):
            unit = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([1, 2, 3, 5, 8, 9, 17, 33]))]
            words += unit * draw.choice([1, 1, 2, 3, 4, 9]) + unit[:draw.randrange(len(unit) + 1)]
        texts.append(draw.choice(["", " "]) + draw.choice([" ", "  ", "\t"]).join(words))
    return texts


def test_runs_equal_a_search_over_all_periods(spark):
    texts = repetitive_texts()
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, runs int")
    got = {r.doc_id: r for r in periodic_runs.scan(docs).withColumn("top", periodic_runs.most_repeated(F.col("runs"))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        if len(words) > 1000:
            want = [(0, len(words), 1)]
        else:
            want = runs_by_hand(words)
        dropped = {k for s, n, q in want for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2])) if want else None
        assert (tuple(got[i].top) if got[i].top else None) == best


def test_runs_of_an_empty_table(spark):
    assert periodic_runs.scan(spark.createDataFrame([], "text string")).collect() == []


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def ranks_by_hand(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, total = len(counted), sum(size for _, _, size in counted)
    holding = Counter(w for _, c, _ in counted for w in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c, size in counted:
            m = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in terms(text) if w in c)
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("trie, block", [(4096, 1000), (7, 3)])
def test_search_equals_all_scores(spark, monkeypatch, trie, block):
    monkeypatch.setattr(lexical, "TRIE", trie)
    monkeypatch.setattr(lexical, "ITEMS", block)
    draw = random.Random(4)
    text = lambda n: " ".join(f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "!? -"), (903, "Été W1, w1;W1"), (904, docs[3][1]), (905, docs[3][1]), (906, "w2 " * 20_000)]
    items = [(i, text(12)) for i in range(7)] + [(50, None), (51, "nowhere"), (52, "w1 w1 Été"), (53, docs[3][1])]
    found = lexical.search(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), k=6)
    assert sorted(map(tuple, found.collect())) == ranks_by_hand(docs, items, 6)


def test_search_of_empty_tables_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r.doc_id for r in lexical.search(docs, items).orderBy("rank").collect()] == [3, 3, None]
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0


def signatures_by_hand(text):
    """Chains of five content words after each stretch of common words."""
    common = {w for words in spots.COMMON_WORDS.values() for w in words.split()}
    words = ["the", *re.findall(r"[^\W_]+", (text or "").lower())]
    content = [(w, words[i - 1] in common) for i, w in enumerate(words) if w not in common]
    return {" ".join(w for w, _ in content[i:i + 5]) for i, (_, spot) in enumerate(content) if spot}


def prose(draw, n):
    return " ".join(draw.choice(["the", "of", "und", "la", *(f"wort{draw.randrange(500)}" for _ in range(9))]) for _ in range(n))


def test_fingerprints_and_likeness(spark):
    draw = random.Random(6)
    texts = [None, "", "the of", "Word", "The house, of the big-wall", prose(draw, 30_000)] + [prose(draw, draw.randrange(80)) for _ in range(80)]
    texts += [" ".join(t.split()[3:]) for t in texts[10:40]] + texts[10:12]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn(
        "signatures", spots.signatures(F.col("text"))).withColumn("mark", spots.fingerprint(F.col("signatures")))
    docs = docs.cache()
    by_hand = [signatures_by_hand(t) for t in texts]
    rows = docs.orderBy("doc_id").collect()
    assert [len(r.signatures) for r in rows] == [len(s) for s in by_hand]
    assert all(len(r.mark) == 8 * len(r.signatures) for r in rows) and rows[10].mark == rows[len(texts) - 2].mark
    other = docs.select((F.col("doc_id") - 1).alias("doc_id"), F.col("signatures").alias("other"))
    for r in docs.join(other, "doc_id").withColumn("like", spots.likeness(F.col("signatures"), F.col("other"))).collect():
        a, b = by_hand[r.doc_id], by_hand[r.doc_id + 1]
        assert r.like == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)

    first = {}
    for i, s in enumerate(by_hand):
        first.setdefault(frozenset(s), i)
    want = {(i, j) for a, i in first.items() for b, j in first.items() if i < j and a and b and len(a & b) >= 0.7 * len(a | b)}
    assert {(r.a, r.b) for r in spots.similar(docs, 0.7).collect()} == want and want


def test_fingerprints_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumn("signatures", spots.signatures(F.col("text")))
    assert docs.count() == 0 and spots.similar(docs).count() == 0
