import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventide.llm import bpe, language, mixing, ngram_join, quality

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_equals_the_library_and_round_trips(spark):
    draw = random.Random(3)
    texts = [None, "", " ", "\n\n x", "a" * 3000, "-" * 777 + " " * 333 + "x", "don't we'll 'sabc ''s's 12³ ½x",
             "漢字🙂🙂 \x85x", "<|endoftext|> hi", "same", "same"]
    texts += ["".join(draw.choice("ab '-=  \n\tsé漢　 🙂1") for _ in range(draw.randrange(60))) for _ in range(500)]
    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks(RANKS).splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode_ordinary(r.text or ""), r.text
        assert bytes(r.decoded).decode() == (r.text or "")


def test_bpe_of_an_empty_table_and_unknown_ids(spark):
    assert bpe.encode(spark.createDataFrame([], "text string"), RANKS).count() == 0
    with pytest.raises(Exception, match="no token has the id"):
        bpe.decode(spark.createDataFrame([(b"\xff\xff\xff\x7f",)], "tokens binary"), RANKS).collect()


def test_bpe_keeps_nothing_of_the_texts_it_has_met():
    ranks, held = bpe.read_ranks(RANKS), []
    for text in range(3):
        words = pa.array([[f" word{text}x{i}" for i in range(20_000)]])
        decoded = bpe._decode_packed(bpe._encode_pieces(words, ranks), ranks)
        assert decoded.to_pylist() == ["".join(words[0].as_py()).encode()]
        del words, decoded
        held.append(pa.total_allocated_bytes())
    assert held[2] - held[0] < 100_000


WORDS = {"en": "the of and with house water light thing".split(), "de": "der die und mit haus wasser licht ding".split()}


def prose(lang, seed, n=60):
    draw = random.Random(f"{lang}{seed}")
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rows = [(i, prose(lang, i), lang) for i in range(60) for lang in WORDS]
    schema = "doc_id long, text string, lang string"
    model = language.fit(spark.createDataFrame(rows + [(999, None, "en"), (998, "x", None)], schema))
    odd = [(0, None, "und"), (1, "", "und"), (2, "12 !", "und"), (3, prose("en", 777, 9000), "en")]
    held = spark.createDataFrame([(i, prose(lang, i), lang) for i in range(100, 130) for lang in WORDS] + odd, schema)
    got = language.identify(held, model).collect()
    assert all(r.language == r.lang and 0 <= r.score <= 1 for r in got) and len(got) == 64
    assert all(r.rejected for r in got if r.language == "und")
    nothing = language.fit(spark.createDataFrame([], schema))
    assert {r.language for r in language.identify(held, nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    good = lambda i: prose("en", i).capitalize() + "."
    bad = lambda i: " | ".join(f"{w}##" for w in prose("en", i).split())
    rows = [(2 * i + q, good(i) if q else bad(i), q) for i in range(80) for q in (0, 1)]
    docs = spark.createDataFrame(rows + [(900, None, 1), (901, "", 0)], "doc_id long, text string, quality int")
    model = quality.fit(docs, docs.where("doc_id < 100").select("doc_id", "quality").union(
        spark.createDataFrame([(3, None), (None, 1)], "doc_id long, quality int")))
    got = quality.score(docs, model).collect()
    assert all((r.score >= quality.THRESHOLD) == bool(r.quality) for r in got if 100 <= r.doc_id < 900)
    assert len(got) == len(rows) + 2 and all(0 <= r.score <= 1 for r in got)
    alike = quality.fit(docs, docs.where("quality = 1").select("doc_id", "quality"))
    assert quality.score(docs, alike).where(F.col("score") < quality.THRESHOLD).count() == 0


def test_quality_is_fitted_on_all_pairs(spark):
    """At the fitted weights the loss over every pair of a good and a bad text has no slope."""
    draw = random.Random(4)
    texts = [prose("en", i) + " |#9"[:draw.randrange(5)] * draw.randrange(6) for i in range(240)]
    rows = [(i, t, int(draw.random() < (0.3 if "|" in t else 0.7))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs, docs.select("doc_id", "quality"))
    x, good = quality._features_of(pa.array(texts)), np.array([q for _, _, q in rows]) == 1
    scale = np.sqrt(x[good].var(0) + x[~good].var(0)) + 1e-6
    pairs = ((x[good][:, None] - x[~good][None]) / scale).reshape(-1, x.shape[1])
    w = model.weights * scale
    slope = pairs.T @ (1 / (1 + np.exp(pairs @ w))) / len(pairs) - quality.RIDGE * w
    assert np.abs(slope).max() < 2e-4 and np.abs(w).max() > 0.1


def grams(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).replace("\n", " ").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_hand(texts):
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            a, b = grams(texts[i]), grams(texts[j])
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def near_copies():
    """Texts of all lengths with changed, dropped and doubled words."""
    draw, texts = random.Random(5), [None, "", "  ", "one two", "One  two", "two one", "a b c d e", "a b c d e f"]
    for i in range(14):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([6, 12, 20, 60, 300]))]
        texts.append(" ".join(words))
        for _ in range(5):
            words = list(words)
            for _ in range(max(1, len(words) // draw.choice([30, 60, 90]))):
                words[draw.randrange(len(words))] = f"x{draw.randrange(4000)}"
            texts.append(" ".join(words[draw.randrange(3):]))
    return dict(enumerate(texts))


@pytest.mark.parametrize("tree_size", [ngram_join.TREE_SIZE, 2000])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, tree_size):
    monkeypatch.setattr(ngram_join, "TREE_SIZE", tree_size)
    texts = near_copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = ngram_join.join_similar(docs).collect()
    want = groups_by_hand(texts)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(grams(texts[r.doc_id])) for r in got)


def test_similar_documents_right_at_the_threshold(spark, monkeypatch):
    """Long texts of which some are half, some almost wholly made of passages that most documents share."""
    monkeypatch.setattr(ngram_join, "COMMON_SHARE", 0.3)
    draw, texts = random.Random(11), {}
    passages = [" ".join(f"p{i}w{j}" for j in range(60)) for i in range(6)]
    for i in range(60):
        own = [f"d{i}w{j}" for j in range(draw.choice([0, 40, 300, 700]))]
        shared = draw.sample(passages, 5)
        texts[2 * i] = " ".join([*own, *shared])
        n = len(grams(texts[2 * i]))
        # New words in front: a copy with n of n + k shingles has a similarity of 0.8 for the largest k.
        texts[2 * i + 1] = " ".join([*(f"x{i}w{j}" for j in range(n // 4 + draw.randrange(2))), texts[2 * i]])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in ngram_join.join_similar(docs).collect()} == groups_by_hand(texts)


def test_similar_documents_of_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert ngram_join.join_similar(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "q r s"), (4, "A B C D E F")]
    got = ngram_join.join_similar(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (4, 1)]


def test_targets_stop_at_twice_the_size():
    assert mixing.targets([100, 100, 100]) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.targets([0, 10]) == [0.0, 15.0] and mixing.targets([]) == [] and mixing.targets([0, 0]) == [0.0, 0.0]


def test_shards_divide_the_quotas_exactly():
    quotas, n = [700, 0, 41, 3], 37
    shards = [mixing.shard_quotas(quotas, n, i) for i in range(n)]
    for source, quota in enumerate(quotas):
        taken = sorted((first, first + size) for first, size in (s[source] for s in shards) if size)
        assert [x for a, b in taken for x in range(a, b)] == list(range(quota))
    assert {sum(size for _, size in s) for s in shards} <= {20, 21}


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 2000)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5000)
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.randrange(80)) for i in range(3000)] + [(9000, "empty", 0), (5, "a", 30), (None, "b", 7)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.plan(sized)
    got = mixing.draw(sized, plan)
    sums = got.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.size("draws")).alias("n")).collect()
    assert got.count() == len(rows) and all(abs(r.n - r.t) < 80 for r in sums)
    assert got.where("size(draws) > 2").count() == 0
    mixed = mixing.shuffled(got)
    assert mixed.count() == got.agg(F.sum(F.size("draws"))).first()[0] and mixed.select("shard").distinct().count() > 20
    assert sorted(map(str, mixing.draw(sized, mixing.plan(sized)).collect())) == sorted(map(str, got.collect()))
    empty = spark.createDataFrame([], sized.schema)
    assert mixing.draw(empty, mixing.plan(empty)).count() == 0
