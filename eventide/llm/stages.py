"""The operators as steps that keep, change or draw documents.

``docs`` has the columns of the documents table (``doc_id``, ``text``,
``source`` and any others); all but ``tokenize`` return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.llm import bpe, mixing, ngram_join, quality, secrets
from eventide.llm.components import stored
from eventide.session import work_dir


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_good(docs: DataFrame, model: quality.Model) -> DataFrame:
    """Documents scored at or above the threshold."""
    scored = quality.score(docs, model, column="quality score")
    return _like(docs, scored.where(F.col("quality score") >= quality.THRESHOLD))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """The document of smallest id of each group of similar ones.

    Rows that repeat an id and a text give one row, different texts under one
    id are judged each for itself, and a row without an id comes before others.
    """
    own = "id and hash of text"
    named = docs.withColumn(own, F.struct("doc_id", F.xxhash64("text").alias("hash")))
    groups = ngram_join.join_similar(named.select(own, "text"), own)
    # Only copies and repeated rows are looked up, so that all other texts stay where they are.
    marks = stored(groups.groupBy(own).agg(F.max(F.col(own) != F.col("component_id")).alias("is copy"), F.count("*").alias("rows of id and text"))
                   .where(F.col("is copy") | (F.col("rows of id and text") > 1)), "copies")
    kept = named.join(ngram_join.small(marks), own, "left").where(F.coalesce("is copy", F.lit(False)) == F.lit(False))
    repeated = F.col("rows of id and text").isNotNull()
    return _like(docs, kept.where(~repeated).union(kept.where(repeated).dropDuplicates([own])))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Credentials replaced by a mask, in the texts that hold any."""
    found = secrets.scan_versions(docs.select("text"), work_dir(docs.sparkSession, "secret-ledger"))
    flagged = docs.withColumn("blob of text", secrets.blob_id(F.col("text"))).join(
        found.select(F.col("blob").alias("blob of text"), F.lit(True).alias("holds secrets")), "blob of text", "left")
    return _like(docs, flagged.withColumn("text", F.when(
        F.col("holds secrets"), secrets.redact(F.col("text"))).otherwise(F.col("text"))))


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row for each time that the mix takes a document, by shard and shuffled there."""
    sized = stored(docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size")), "sizes")
    packed = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mixing.shuffled(mixing.draw(packed, mixing.plan(sized))).select("document.*")


def tokenize(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with packed token ids and their number; ``text`` is what the ids decode to.

    Tokens are stored before they are decoded: in one pass each task would hold
    two Python processes, and an executor keeps them, with their words, for later steps.
    """
    tokens = stored(bpe.encode(docs, ranks_path).drop("text"), "tokens")
    return (bpe.decode(tokens, ranks_path, decoded="text").withColumn("text", F.col("text").cast("string"))
            .withColumn("n_tokens", F.expr("octet_length(tokens) div 4")))
