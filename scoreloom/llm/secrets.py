"""Search for secrets in every version of every file, with a ledger of what has been searched.

A text is known by its digest, so one that stands under many paths, or comes
back later, is searched once. The ledger has the rules, each with its version,
that were applied to a digest, and what they found. A run applies only those
rules that a digest hasn't had yet, adds them to the ledger, and joins all
findings back to the paths. Everything is a native expression.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, new_output_dir
from ..sources.tables import read_table
from .grouping import attach_groups


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group number ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with the rule, so that texts are searched again."""
        return f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


# Minimum lengths of access keys and hexadecimal strings are part of their patterns: shorter runs hold no match.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,80}:[^\s/@]{3,80}@"),
)
COMMON_KINDS = ("assign", "access", "hex")

# Lengths summed in one go; keeps texts with very many matches from costing the square of their number.
RUN = 256

SPANS = "array<struct<start:bigint,stop:bigint,version:string>>"
LEDGER = f"blob binary, versions array<string>, spans {SPANS}"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, n: total + n)


def _sums_before(lengths: Column) -> Column:
    """For each place of ``lengths``, the sum of all before it."""
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / RUN).cast("int")),
                       lambda i: _sum(F.slice(lengths, i * RUN + 1, F.lit(RUN))))
    whole = _let(runs, lambda r: F.transform(r, lambda _, i: _sum(F.slice(r, F.lit(1), i))))
    return _let(whole, lambda w: F.transform(lengths, lambda _, i: F.get(w, F.floor(i / RUN).cast("int")) + _sum(
        F.slice(lengths, (F.floor(i / RUN) * RUN + 1).cast("int"), i % RUN))))


def matches(text: Column, rule: Rule) -> Column:
    """Spans of the rule's matches in code points, leftmost first, none overlapping another.

    Native functions return the texts of matches only; the lengths of what
    stands between them give their places.
    """
    found = F.struct(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"),
                     F.split(text, rule.pattern, -1).alias("between"))

    def spans(f):
        lengths = F.transform(f["whole"], lambda m, i: (
            F.char_length(F.get(f["between"], i)) + F.char_length(m)).cast("bigint"))
        stops = _let(lengths, lambda n: F.zip_with(n, _sums_before(n), lambda own, before: own + before))
        placed = F.zip_with(stops, f["whole"], lambda stop, m: F.struct(
            (stop - F.char_length(m)).alias("start"), stop.alias("stop"), F.lit(rule.version).alias("version")))
        return F.filter(placed, lambda _, i: F.char_length(F.get(f["part"], i)) >= rule.least)

    return F.when(text.rlike(rule.pattern), _let(found, spans)).otherwise(F.array()).cast(SPANS)


def search_new(texts: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the pairs of text and rule version that ``ledger`` lacks.

    ``texts`` has ``blob`` (digest) and ``text``; repeats are reduced where they are read.
    """
    had = ledger.groupBy("blob").agg(F.flatten(F.collect_set("versions")).alias("had"))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    due = (texts.groupBy("blob").agg(F.first("text").alias("text")).join(had, "blob", "left")
           .withColumn("versions", F.when(F.col("had").isNull(), wanted).otherwise(F.array_except(wanted, F.col("had"))))
           .filter(F.size("versions") > 0))
    found = [F.when(F.array_contains("versions", rule.version), matches(F.col("text"), rule))
             .otherwise(F.array().cast(SPANS)) for rule in rules]
    return due.select("blob", "versions", F.concat(*found).alias("spans"))


def scan_history(files: DataFrame, ledger_folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All findings in ``files`` (doc_id, text), which may hold many versions of a file.

    What is new is searched first, and added to the ledger in ``ledger_folder``,
    which may not exist yet. Returns doc_id, blob and ``spans`` (start, place of
    the rule in ``rules``, kind, stop) in this order, one row for each row of
    ``files``. Rows may repeat or lack a doc_id; a null text counts as empty.
    """
    spark = files.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = files.select("doc_id", F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_folder)
    ledger = spark.read.schema(LEDGER).parquet(ledger_folder)
    search_new(texts.select("blob", "text"), ledger, rules).write.mode("append").parquet(ledger_folder)

    versions = F.array(*[F.lit(rule.version) for rule in rules])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    current = F.transform(F.filter("spans", lambda s: F.array_contains(versions, s["version"])), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(versions, s["version"]).alias("rule"),
        F.get(kinds, (F.array_position(versions, s["version"]) - 1).cast("int")).alias("kind"), s["stop"].alias("stop")))
    found = (spark.read.schema(LEDGER).parquet(ledger_folder).select("blob", current.alias("spans"))
             .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    rows = cut_lineage(texts.select("doc_id", "blob"))
    groups = cut_lineage(rows.groupBy("blob").agg(F.count("*").alias("size")).join(found, "blob"))
    return attach_groups(rows, groups, "blob", "size").select("doc_id", "blob", "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each common kind, a digest of these, and all spans as text."""
    found = scan_history(read_table(spark, folder, "documents"), new_output_dir(spark, "secrets") + "/ledger")
    common = F.filter("spans", lambda s: s["kind"].isin(*COMMON_KINDS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in COMMON_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(common), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
