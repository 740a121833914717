"""Licence scans by canonical digest.

Case, punctuation, copyright lines and spellings that licences use side by
side differ between copies of the same licence.  A text is brought to a
canonical form without them and hashed; a hash join with the digests of known
licences then names it.  A whole text can be a licence, and so can one of its
lines (a notice such as "Released under the MIT License.").
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, functions as F

from eventide.llm.license_texts import KNOWN_TEXTS

# Spellings that count as equal, as whole words in lower case.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "sub license": "sublicense", "organisation": "organization", "favour": "favor", "honour": "honor",
    "recognise": "recognize", "per cent": "percent", "copyright owner": "copyright holder",
    "copyright holders": "copyright holder", "non commercial": "noncommercial", "https": "http",
}
# A line that only names holders and years.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(copyright|\(c\)|©)([^\p{L}\p{N}\n]|copyright|\(c\))*"
                  r"(\d{4}|year|yyyy)[^\n]*$")


def _canonical(texts: DataFrame, text: str, *others: str) -> DataFrame:
    """``words``: the text in lower case, with one space for all else between words.

    Lines stay apart; copyright lines are empty and equivalent spellings equal.
    """
    low = texts.select(*others, F.lower(F.coalesce(F.col(text), F.lit(""))).alias("low"))
    named = F.contains("low", F.lit("copyright")) | F.contains("low", F.lit("(c)")) | F.contains("low", F.lit("©"))
    low = low.select(*others, F.when(named, F.regexp_replace("low", COPYRIGHT_LINE, "")).otherwise(F.col("low")).alias("low"))
    words = low.select(*others, F.regexp_replace(
        F.regexp_replace("low", "\r\n?", "\n"), r"[^\p{L}\p{N}\n]+", " ").alias("words"))
    standard = F.col("words")
    for spelling, equal in EQUIVALENT.items():
        standard = F.regexp_replace(standard, rf"\b{spelling}\b", equal)
    found = reduce(or_, (F.contains("words", F.lit(spelling)) for spelling in EQUIVALENT))
    return words.select(*others, F.when(found, standard).otherwise(F.col("words")).alias("words"))


def _digests(texts: DataFrame, text: str, *others: str) -> DataFrame:
    """One row for the whole text (``line`` 0) and one for each line that is not empty.

    ``text_sha256`` and ``digest`` are null where a text has no words.
    """
    lines = _canonical(texts, text, *others).select(*others, F.filter(
        F.transform(F.split("words", "\n"), lambda x: F.trim(x)), lambda x: x != "").alias("lines"))
    whole = lines.select(*others, "lines", F.when(
        F.size("lines") > 0, F.sha2(F.array_join("lines", " "), 256)).alias("text_sha256"))
    return whole.select(*others, "text_sha256", F.posexplode(F.concat(
        F.array("text_sha256"), F.transform("lines", lambda x: F.sha2(x, 256)))).alias("line", "digest"))


def scan(docs: DataFrame, known: Mapping[str, list[str]] = KNOWN_TEXTS, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """The known licences of each document, whole and by line.

    Returns one row per distinct ``key`` and canonical whole text: the key,
    ``text_sha256`` of the canonical form (null if nothing of the text is
    left), ``license`` (the known licence that the whole text is, else null)
    and ``notices`` (the sorted licences that single lines name).  Null and
    empty texts have no licence; rows that repeat give one row.
    """
    listed = docs.sparkSession.createDataFrame(
        [(name, t) for name, texts in known.items() for t in texts], "license string, known_text string")
    digests = (_digests(listed, "known_text", "license").where("line = 0")
               .groupBy("digest").agg(F.min("license").alias("license")))
    named = _digests(docs, text, key).join(digests, "digest", "left")
    return named.groupBy(key, "text_sha256").agg(
        F.min(F.when(F.col("line") == 0, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(F.col("line") > 0, F.col("license")))).alias("notices"))
