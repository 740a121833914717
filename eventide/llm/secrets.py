"""Secret scans over versioned texts with an incremental blob ledger.

Every version of a file is content-addressed by the SHA-256 of its text.  A
ledger keeps which blobs were scanned under which rule version, and where
findings lie.  A run scans only pairs that the ledger lacks, one text per
distinct blob, and joins the findings back to every path that holds the blob.
All work is DataFrame expressions; matches are located by adding up the
lengths of the matches and of the gaps between them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventide.sources.output import is_committed


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern and the least length of one of its groups.

    Where ``hints`` are given, every match holds one of them in lower case;
    texts without any are not searched.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    hints: tuple[str, ...] = ()

    def occurs(self, text: Column) -> Column:
        hinted = reduce(or_, (F.contains(F.lower(text), F.lit(h)) for h in self.hints), F.lit(not self.hints))
        return hinted & text.rlike(self.pattern)


RULES_VERSION = "1"
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 6, 2,
         ("passw", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    # A run of at least 24 digits: whole runs, as the pattern is greedy.
    Rule("hex", r"[0-9a-f]{24,}", 24),
)


def blob_id(text: Column) -> Column:
    """The content address of a text; a null text has that of an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _pieces(text: Column, rule: Rule) -> Column:
    """The text as (gap, match, long enough) in order; the last match is null."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    return F.transform(found, lambda x: F.struct(
        x["gap"].alias("gap"), x["found"].alias("found"),
        (F.length(x["part"]) >= rule.least).alias("counts")))


def find(texts: DataFrame, key: str, text: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row ``(key, kind_no, start, end)`` for each secret of each text.

    ``key`` must identify a row.  Matches of a rule are leftmost and do not
    overlap; those that are too short are dropped.  Places count code points;
    ``end`` is exclusive.
    """
    each = [F.when(r.occurs(F.col(text)), F.transform(_pieces(F.col(text), r), lambda x, i: F.struct(
        F.lit(no).alias("kind_no"), i.alias("i"), F.length(x["gap"]).alias("gap"),
        F.length(x["found"]).alias("found"), x["counts"].alias("counts")))) for no, r in enumerate(rules)]
    rows = texts.select(F.col(key), F.explode(F.flatten(F.filter(F.array(*each), lambda x: x.isNotNull()))).alias("m"))
    before = Window.partitionBy(key, "kind_no").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    ended = F.sum(F.col("gap").cast("long") + F.coalesce("found", F.lit(0))).over(before)
    return (rows.select(key, "m.*").withColumn("end", ended).where("counts")
            .select(key, "kind_no", (F.col("end") - F.col("found")).alias("start"), "end"))


def redact(text: Column, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]") -> Column:
    """The text with each secret replaced by ``mask``, rule after rule."""
    for rule in rules:
        kept = F.transform(_pieces(text, rule), lambda x: F.concat(
            x["gap"], F.when(x["counts"], F.lit(mask)).otherwise(F.coalesce(x["found"], F.lit("")))))
        text = F.when(rule.occurs(text), F.array_join(kept, "")).otherwise(text)
    return text


def _parts(spark: SparkSession, ledger: str, name: str, empty: str) -> DataFrame:
    path = f"{ledger.rstrip('/')}/{name}"
    found = spark.createDataFrame([], empty)
    # Each run adds one folder, listed in the ledger's table of runs.
    runs = f"{ledger.rstrip('/')}/runs"
    if is_committed(spark, runs):
        names = [r.run for r in spark.read.parquet(runs).orderBy("run").collect()]
        if names:
            found = spark.read.schema(empty).parquet(*[f"{path}/{n}" for n in names])
    return found


def scan_versions(versions: DataFrame, ledger: str, text: str = "text",
                  rules: Sequence[Rule] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Bring the ledger up to date with ``versions``; return all its findings.

    ``ledger`` is a folder on shared storage that belongs to this function; it
    is made by the first run.  A run that fails leaves no trace in the ledger's
    list of runs, so the next run scans its blobs again.  Returns one row per
    blob that holds a secret under ``rules_version``: ``blob`` and ``found``,
    an array of ``(start, kind_no, end)`` in that order.  Null texts count as
    empty; repeated texts are scanned once, however many paths hold them.
    """
    spark = versions.sparkSession
    scanned = _parts(spark, ledger, "scanned", "blob binary, rules string")
    blobs = (versions.select(blob_id(F.col(text)).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
             .dropDuplicates(["blob"]))
    new = blobs.join(scanned.where(F.col("rules") == rules_version).select("blob"), "blob", "left_anti")
    run, root = uuid.uuid4().hex, ledger.rstrip("/")
    hits = find(new, "blob", "text", rules)
    (hits.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "kind_no", "end"))).alias("found"))
     .withColumn("rules", F.lit(rules_version)).write.parquet(f"{root}/findings/{run}"))
    (versions.select(blob_id(F.col(text)).alias("blob")).distinct()
     .join(scanned.where(F.col("rules") == rules_version).select("blob"), "blob", "left_anti")
     .withColumn("rules", F.lit(rules_version)).write.parquet(f"{root}/scanned/{run}"))
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{root}/runs")
    findings = _parts(spark, ledger, "findings",
                      "blob binary, found array<struct<start:bigint,kind_no:int,end:bigint>>, rules string")
    return findings.where(F.col("rules") == rules_version).drop("rules").dropDuplicates(["blob"])


def spans_text(found: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(
        ":", kinds[x["kind_no"]], x["start"].cast("string"), x["end"].cast("string"))), ",")
