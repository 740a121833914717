"""The operators applied to whole tables with production settings.

Each query is a function of ``(spark, base_dir)`` and reads the Parquet tables
of ``base_dir``.  Digest columns stand for real outputs (texts, spans, token
sequences), so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm import (bpe, language, lexical, licenses, mixing, ngram_join, periodic_runs, quality,
                          secrets, top_k, url_filter, vector_links)
from eventide.llm.components import stored
from eventide.session import work_dir
from eventide.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The known licences that each document is or names."""
    return licenses.scan(_table(spark, base_dir, "documents", "doc_id", "text"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block each crawled page by its address."""
    pages = url_filter.with_host_and_path(_table(spark, base_dir, "pages", "page_id", "url"))
    levels = url_filter.build_cascade(url_filter.listed_by_words(pages))
    return url_filter.judge(pages, levels).drop("url")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds credentials, through a new ledger."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    found = secrets.scan_versions(docs, work_dir(spark, "secret-ledger"))
    spans = F.coalesce(secrets.spans_text(F.col("found")), F.lit(""))
    kinds = F.coalesce(F.transform("found", lambda x: x["kind_no"]), F.array().cast("array<int>"))
    of_kind = {f"n_{rule.kind}": (F.size(kinds) - F.size(F.array_remove(kinds, no))).cast("long")
               for no, rule in enumerate(secrets.RULES)}
    return (docs.select("doc_id", secrets.blob_id(F.col("text")).alias("blob")).join(found, "blob", "left")
            .select("doc_id", *(c.alias(n) for n, c in of_kind.items()),
                    F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of each document, encoded and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = bpe.encode(_table(spark, base_dir, "documents", "doc_id", "text"), ranks)
    return bpe.decode(tokens, ranks).select(
        "doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _remainder(key: str, of: int):
    return F.crc32(F.col(key).cast("string")) % of


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def quality_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> quality.Model:
    """The quality model of ``docs``, fitted on four fifths of the labels."""
    labels = _table(spark, base_dir, "labels", "doc_id", "quality")
    return quality.fit(docs, labels.where(_remainder("doc_id", 5) != 0))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of each document."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    return quality.score(docs, quality_model(spark, docs, base_dir)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document a mix with weighted sources takes."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text", "source")
    sized = stored(docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size")), "sizes")
    return mixing.draw(sized, mixing.plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
        F.transform("draws", lambda x: x["shard"]).alias("shards"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth vector."""
    vectors = _table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return top_k.search(vectors, F.col("vec_id") % 50 == 0, 5)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with mostly the same five-word shingles."""
    return ngram_join.join_similar(_table(spark, base_dir, "documents", "doc_id", "text"))


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors."""
    return vector_links.link(_table(spark, base_dir, "embeddings", "vec_id", "embedding", "label"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return lexical.search(_table(spark, base_dir, "documents", "doc_id", "text"),
                          _table(spark, base_dir, "benchmark", "item_id", "text"))


def run_report(docs: DataFrame) -> DataFrame:
    """The repeating stretches of each document: their number, the most repeated one, and digests."""
    found = periodic_runs.scan(docs.select("doc_id", "text")).withColumn("top", periodic_runs.most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
