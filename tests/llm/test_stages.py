import os

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import queries, quality, secrets, stages

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "target double, block int, draws string, shard long, size long")
BASE = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def documents(spark, texts):
    """Documents with columns named like those that the operators add."""
    rows = [(i, t, "en", "ab"[i % 2 if i else 0], 1, 0.5, 7, "drawn", 3, 4) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_text_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(50))
    texts = [(1, long), (1, "quite another text under this id"), (2, long), (3, long + " end"), (3, "alone here"), (4, None), (5, None), (4, None)]
    kept = stages.keep_one_of_similar(documents(spark, texts))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted(
        [(1, long), (1, "quite another text under this id"), (3, "alone here"), (4, ""), (5, "")])


def test_secrets_are_masked_and_other_texts_stay(spark):
    # a made-up credential
    docs = documents(spark, [(1, "the password = hunter2hunter2 is old"), (2, "no secret"), (3, None)])
    got = {r.doc_id: r.text for r in stages.mask_secrets(docs).collect()}
    assert "hunter2hunter2" not in got[1] and got[2] == "no secret" and got[3] is None


def test_mix_keeps_the_columns_of_documents(spark):
    docs = documents(spark, [(i, "word " * (i % 40)) for i in range(400)])
    mixed = stages.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).select("doc_id").distinct().count() <= 400
    assert mixed.join(docs, docs.columns, "left_anti").count() == 0 and mixed.count() > 0


def test_tokens_decode_to_the_text(spark):
    docs = documents(spark, [(1, "Ein Tag, drei Wörter 🙂"), (2, ""), (3, None)])
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    got = {r.doc_id: r for r in stages.tokenize(docs, ranks).collect()}
    assert got[1].text == "Ein Tag, drei Wörter 🙂" and got[1].n_tokens == len(got[1].tokens) // 4 > 0
    assert got[2].text == got[3].text == "" and got[3].n_tokens == 0


def test_pipeline_over_odd_rows(spark):
    docs = spark.read.parquet(f"{BASE}/documents.parquet")
    tokens = corpus_pipeline.run(spark, BASE)
    assert set(docs.columns) | {"tokens", "n_tokens"} == set(tokens.columns)
    assert 0 < tokens.select("doc_id").distinct().count() < docs.count()


COLUMNS = {
    queries.url_verdicts: "page_id host path rule verdict",
    queries.secret_scan: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.source_mix: "doc_id size source_size target taken",
    queries.linked_vectors: "vec_id n_links component_id kept",
    queries.nearest_vectors: "query_id rank vec_id score",
    queries.bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.language_id: "doc_id held_out lang_pred score",
    queries.similar_documents: "doc_id n_shingles component_id",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.ranked_documents: "item_id rank doc_id score",
}


def test_queries_return_a_row_for_every_input_row(spark):
    rows = {t: spark.read.parquet(f"{BASE}/{t}.parquet").count() for t in ("documents", "pages", "embeddings")}
    table = {"page_id": "pages", "doc_id": "documents", "vec_id": "embeddings"}
    for query, columns in COLUMNS.items():
        result = query(spark, BASE)
        assert result.columns[:len(columns.split())] == columns.split(), query
        if result.columns[0] in table:
            assert result.count() == rows[table[result.columns[0]]], query


def test_models_of_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert quality.score(empty, quality.fit(empty, empty.select("doc_id", "quality"))).count() == 0
    assert secrets.scan_versions(empty.select("text"), f"{tmp_path}/ledger").count() == 0


def test_tokenizing_holds_one_python_process_for_a_task(spark, capsys):
    docs = spark.createDataFrame([(1, "a text", "web")], "doc_id long, text string, source string")
    tokens = stages.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    tokens.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert [r.text for r in tokens.collect()] == ["a text"]
