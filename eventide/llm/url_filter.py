"""URL filters: allow and block rules, then a Bloom filter cascade of hosts.

The hosts of a corpus are all known, so a blocklist can be held exactly in a
few bits per listed host.  Level 1 is a Bloom filter of the listed hosts.
Level 2 holds those unlisted hosts of the corpus that level 1 takes for
listed, level 3 the listed ones that level 2 takes for unlisted, and so on
until no host is mistaken.  A host's first miss tells its side.  Looking a URL
up needs no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from eventide.session import work_dir

# (host, path, verdict); a rule fits its host and all subdomains.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Topics whose sites are blocked; a word between dots or hyphens of a host.
BLOCKED_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


# Bits and probes of a level: a false-positive rate of one half needs a single
# probe and 1.44 bits a key.
BITS_PER_HALVING = 1 / math.log(2)


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    address, start = F.col(url), F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.substr(address, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def listed_by_words(hosts: DataFrame, words: Sequence[str] = BLOCKED_WORDS) -> DataFrame:
    """``(host, listed)`` for each distinct host; listed if one of its words is."""
    own = F.split(F.col("host"), "[.-]")
    return hosts.select("host").distinct().withColumn("listed", F.arrays_overlap(own, F.array(*map(F.lit, words))))


class Level:
    """One Bloom filter, stored as a one-row table of 64-bit words."""

    def __init__(self, keys: DataFrame, number: int, n_keys: int, rate: float, path: str):
        self.number, halvings = number, max(1, round(-math.log2(rate)))
        self.n_words = max(1, math.ceil(n_keys * halvings * BITS_PER_HALVING / 64))
        self.n_probes = halvings
        bits = keys.select(F.explode(F.array(*self._probes(F.col("host")))).alias("bit"))
        words = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
        every = keys.sparkSession.range(self.n_words).withColumnRenamed("id", "word")
        (every.join(words, "word", "left").groupBy()
         .agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
         .select(F.transform("w", lambda x: x["bits"]).alias("words")).write.parquet(path))
        self.table = keys.sparkSession.read.parquet(path)

    def _probes(self, host: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.number), F.lit(i), host), F.lit(self.n_words * 64))
                for i in range(self.n_probes)]

    def holds(self, host: Column) -> Column:
        hit = F.lit(True)
        for bit in self._probes(host):
            word = F.get(self.table.scalar(), F.floor(bit / 64).cast("int"))
            hit = hit & (F.getbit(word, (bit % 64).cast("int")) == 1)
        return hit


def build_cascade(hosts: DataFrame) -> list[Level]:
    """The cascade for ``hosts``: one row ``(host, listed)`` for each host that will be looked up.

    The first level lets through about as many unlisted hosts as there are
    listed ones, so the whole cascade takes a few bits per listed host and a
    bit per halving of their share: its size follows the list, not the corpus.
    """
    spark, folder = hosts.sparkSession, work_dir(hosts.sparkSession, "cascade")
    hosts.write.parquet(f"{folder}/hosts")
    rows = spark.read.parquet(f"{folder}/hosts")
    encoded, others = rows.where("listed"), rows.where("NOT listed")
    n_encoded, n_others = encoded.count(), others.count()
    levels: list[Level] = []
    rate = min(0.5, max(n_encoded, 1) / max(n_others, 1))
    while True:
        number = len(levels) + 1
        levels.append(Level(encoded, number, n_encoded, rate, f"{folder}/level-{number}"))
        mistaken = others.where(levels[-1].holds(F.col("host")))
        mistaken.write.parquet(f"{folder}/mistaken-{number}")
        mistaken = spark.read.parquet(f"{folder}/mistaken-{number}")
        n_mistaken = mistaken.count()
        if not n_mistaken:
            return levels
        encoded, others, n_encoded, rate = mistaken, encoded, n_mistaken, 0.5


def is_listed(host: Column, levels: Sequence[Level]) -> Column:
    """Exact for every host that the cascade was built with."""
    listed = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        listed = F.when(~level.holds(host), F.lit(level.number % 2 == 0)).otherwise(listed)
    return listed


def judge(urls: DataFrame, levels: Sequence[Level], rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``rule`` and ``verdict`` to rows with ``host`` and ``path``.

    The longest rule that fits decides; without one, ``rule`` is null and the
    cascade blocks listed hosts and allows the others.  An empty host fits no
    rule and is allowed.  Repeated rows are judged alike.
    """
    rule = verdict = None
    for host, path, says in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = (F.col("path").startswith(path)
                & ((F.col("host") == host) | F.col("host").endswith("." + host)))
        rule = (F if rule is None else rule).when(fits, F.lit(host + path))
        verdict = (F if verdict is None else verdict).when(fits, F.lit(says))
    method = F.when(is_listed(F.col("host"), levels), F.lit("block")).otherwise(F.lit("allow"))
    if rule is None:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": method})
    return urls.withColumns({"rule": rule, "verdict": verdict.otherwise(method)})
