"""Document fingerprints from the words that follow common ones.

A common word such as "the" or "und" marks a spot, and the chain of content
words after it, common words skipped, is one signature.  Spots lie in running
prose, so menus and other boilerplate around it hardly show.  A document is
the set of its signatures; two are as alike as the Jaccard index of their sets.

``similar`` finds the pairs of a whole table.  Sets are partitioned by length,
as those that differ too much in length can't be alike; within neighbouring
partitions only sets that share one of their first signatures meet, and their
overlap is counted where the exact lengths still allow the wanted likeness.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

# Words that mark a spot: frequent grammatical words of the languages expected.
COMMON_WORDS = {
    "en": "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the "
          "their they this to was we were which will with you",
    "de": "als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in "
          "ist mit nicht oder sich sie sind und von war wie wir zu zum zur",
    "fr": "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour "
          "que qui sa se ses son sont sur un une vous",
    "es": "al como con de del el ella en entre es esta este fue ha la las lo los más no o para pero por que se sin su "
          "sus un una y ya",
}
# Content words of a chain.
CHAIN = 5
SPOT = "\u0001"


def _any_of(words: dict[str, str]) -> str:
    """A pattern for the words, by first letter so that few are tried at each place."""
    of_letter: dict[str, list[str]] = {}
    for word in sorted({"the", *(w for listed in words.values() for w in listed.split())}):
        of_letter.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in of_letter.items()) + ")"


def signatures(text: Column, common_words: dict[str, str] = COMMON_WORDS, chain: int = CHAIN) -> Column:
    """The ordered distinct signatures of a text, as numbers.

    Words are runs of letters and digits in lower case.  The beginning of a
    text marks a spot too, so every text with a content word has a signature;
    the last chains of a text may be shorter.  Null, empty and wordless texts
    and those of common words only have none.
    """
    # The text begins with a common word, so that its first words form a chain too.
    whole = F.concat(F.lit(" the "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))
    plain = F.regexp_replace(whole, r"[^\p{L}\p{N}]++", " ")
    # Each stretch of common words becomes a mark on the content word behind it.
    marked = F.regexp_replace(plain, f" (?:{_any_of(common_words)} )++", f" {SPOT}")
    chains = F.regexp_extract_all(marked, F.lit(f"{SPOT}(?=([^ ]++(?: [^ ]++){{0,{chain - 1}}}+))"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.crc32(F.replace(c, F.lit(SPOT), F.lit(""))))))


def fingerprint(found: Column) -> Column:
    """Signatures as one string: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(found, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard index of two sets of signatures; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def similar(docs: DataFrame, least: float = 0.8, key: str = "doc_id", found: str = "signatures") -> DataFrame:
    """Links ``(a, b, likeness)`` between different sets that are alike.

    ``a < b`` are the smallest keys of their sets; documents with equal sets
    are one there, and a key of a repeated row or none is no link.  Documents
    without signatures link with nothing.
    """
    sets = (docs.where((F.size(found) > 0) & F.col(key).isNotNull())
            .groupBy(F.col(found).alias("own")).agg(F.min(key).alias("id")).withColumn("n", F.size("own")))
    # Lengths of one partition differ by less than the factor that likeness allows.
    part = F.floor(F.log("n") / -math.log(least) + 1e-9).cast("int")
    first = F.slice("own", 1, F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1)
    spots = sets.select("id", "n", part.alias("part"), F.explode(first).alias("spot"))
    other = spots.select(F.col("id").alias("id_b"), F.col("n").alias("n_b"), "spot",
                         F.explode(F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1)).alias("part"))
    close = F.least("n", "n_b") >= least * F.greatest("n", "n_b") - 1e-9
    pairs = spots.join(other, ["part", "spot"]).where((F.col("id") < F.col("id_b")) & close).select("id", "id_b").distinct()
    return (pairs.join(sets.select("id", F.col("own").alias("set_a")), "id")
            .join(sets.select(F.col("id").alias("id_b"), F.col("own").alias("set_b")), "id_b")
            .select(F.col("id").alias("a"), F.col("id_b").alias("b"), likeness(F.col("set_a"), F.col("set_b")).alias("likeness"))
            .where(F.col("likeness") >= least - 1e-9))
