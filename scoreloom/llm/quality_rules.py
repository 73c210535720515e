"""Quality rules whose cutoffs are certified against labelled documents.

A rule rejects documents on which a measure exceeds a cutoff. A part of the
labelled documents proposes cutoffs for every language, from loose to strict,
each between the good documents and the bad ones beyond them. The others
certify: the next stricter cutoffs are accepted as long as an exact binomial test
shows that all rules together reject good documents more rarely than allowed.
The first failure ends the series, so all its tests share one level, which is
divided by the number of languages. Everything is a native expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table

WORD_BREAKS = r"[\x20\x09-\x0D]+"
WINDOW = 5

# Share of good documents that all rules together may reject in a language, and
# the chance that this is broken in any language.
MAX_FALSE_REJECTION = 0.02
RISK = 0.05

# Cutoffs lie above these quantiles of the good documents that propose them, in this order.
STRICTNESS = [1.0, 0.9995, 0.999, 0.998, 0.995, 0.99]

# Of the bad documents beyond such a quantile, this share may lie below the cutoff's upper end.
BAD_BELOW = 0.05

# One labelled document in this many proposes cutoffs, the others certify them.
PROPOSING = 4

# More languages than this are joined by shuffle instead of broadcast.
MAX_BROADCAST_STRATA = 10_000

RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of five whose words occur again in the same text."""
    def covered(windows):
        def positions(ranked):
            def repeated(item, i):
                return (F.get(ranked, i - 1)["h"] == item["h"]) | (F.get(ranked, i + 1)["h"] == item["h"])
            return F.array_sort(F.transform(F.filter(ranked, repeated), lambda item: item["i"]))

        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        reach = lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.get(at, i + 1) - p).cast("long")),
            F.lit(0).cast("long"), lambda total, n: total + n)
        repeats = _let(_let(ranked, positions), reach)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(repeats)

    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
                          lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
    return _let(windows, covered)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures that the rules use to every document.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows found twice or more),
    ``n_capitals``, ``n_marks`` and ``base_failed``. A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    from_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).alias("n_repeat_words")))
    # A generated column is computed once, however often filters and later columns read it.
    measured = docs.select(
        "*", F.explode(F.array(from_words)).alias("_w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"))
    return measured.select("*", "_w.*").drop("_w").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _log_factorial(n: Column) -> Column:
    n = n.cast("double")
    stirling = ((n + 0.5) * F.log(n) - n + 0.5 * math.log(2 * math.pi)
                + 1 / (12 * n) - 1 / (360 * n ** 3) + 1 / (1260 * n ** 5))
    return F.when(n > 20, stirling).otherwise(F.log(F.factorial(F.least(n, F.lit(20.0)).cast("int")).cast("double")))


def binomial_tail(k: Column, n: Column, rate: float, terms: int = 2000) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate); 1 where k is not below the mean.

    Sums ``terms`` exact terms downwards from k; what lies below them is
    bounded by a geometric series, so the result is never too small.
    """
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * math.log(rate) + (n - k) * math.log1p(-rate))

    def ratio(i):
        return i * (1 - rate) / ((n - i + 1) * rate)

    def step(state, i):
        term = state["term"] * ratio(i)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    down = F.when(k > 0, F.sequence(k, F.greatest(k - terms + 1, F.lit(1).cast("long")))).otherwise(
        F.array().cast("array<bigint>"))
    rest = F.greatest(k - terms, F.lit(0).cast("long"))
    summed = F.aggregate(down, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")), step,
                         lambda s: s["total"] + s["term"] * ratio(rest) / (1 - ratio(rest)))
    return F.when(k < n * rate, F.least(first * summed, F.lit(1.0))).otherwise(1.0)


def _exceeds(values: Column, cutoffs: Column) -> Column:
    """Whether any of ``values`` lies above its cutoff; a rule without one rejects nothing."""
    return F.exists(F.zip_with(values, cutoffs, lambda value, cutoff: F.coalesce(value > cutoff, F.lit(False))), lambda x: x)


def certified_cutoffs(measured: DataFrame, labels: DataFrame,
                      max_false_rejection: float = MAX_FALSE_REJECTION, risk: float = RISK) -> DataFrame:
    """(stratum, cutoffs): for every language with certified cutoffs, one for each rule, null where it rejects nothing.

    ``labels`` (doc_id, quality) marks good documents with 1, bad ones with 0; of
    repeated labels the best counts, those without doc_id or quality don't.
    Documents without a language form a group of their own.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"))
    rated = cut_lineage(measured.filter("not base_failed").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), F.array(*map(F.expr, RULES.values())).alias("values"))
        .join(known, "doc_id")
        .withColumn("proposes", F.crc32(F.col("doc_id").cast("string")) % PROPOSING == 0))

    # For each rule and level: the good documents end at ``good_end``, most bad ones beyond that lie above ``bad_start``.
    by_rule = rated.filter("proposes").select("stratum", "good", F.posexplode("values").alias("rule", "value"))
    ends = by_rule.filter("good").groupBy("stratum", "rule").agg(F.percentile_approx("value", STRICTNESS, 100_000).alias("ends")) \
        .select("stratum", "rule", F.posexplode("ends").alias("level", "good_end"))
    beyond = by_rule.filter("not good").join(ends, ["stratum", "rule"]).filter("value > good_end").groupBy(
        "stratum", "rule", "level").agg(F.percentile_approx("value", BAD_BELOW, 100_000).alias("bad_start"))
    levels = ends.join(beyond, ["stratum", "rule", "level"], "left").groupBy("stratum", "level").agg(
        F.array_sort(F.collect_list(F.struct("rule", ((F.col("good_end") + F.col("bad_start")) / 2).alias("cutoff")))).alias("rules"))
    tried = cut_lineage(levels.select("stratum", "level", F.col("rules.cutoff").alias("cutoffs")))

    rejected = _exceeds(F.col("values"), F.col("cutoffs"))
    strata = max(1, tried.select("stratum").distinct().count())
    small = strata <= MAX_BROADCAST_STRATA
    counted = rated.join(F.broadcast(tried) if small else tried, "stratum").groupBy("stratum", "level").agg(
        F.count_if(~F.col("proposes") & F.col("good")).alias("n"),
        F.count_if(~F.col("proposes") & F.col("good") & rejected).alias("k"),
        F.count_if(F.col("proposes") & ~F.col("good") & rejected).alias("caught"))
    passed = (F.col("n") > 0) & (binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= risk / strata)
    series = counted.select("stratum", "level", "caught", passed.alias("passed"))
    failure = series.groupBy("stratum").agg(F.min(F.when(~F.col("passed"), F.col("level"))).alias("failure"))
    # Of the accepted levels, the loosest that catches the most: stricter ones only cost good documents.
    chosen = series.join(failure, "stratum").filter("failure is null or level < failure").groupBy("stratum").agg(
        F.max_by("level", F.struct("caught", -F.col("level"))).alias("level"))
    return tried.join(chosen, ["stratum", "level"]).select("stratum", "cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false for documents that fail the base rules or exceed a certified cutoff."""
    cutoffs = cut_lineage(cutoffs)
    few = cutoffs.count() <= MAX_BROADCAST_STRATA
    joined = measured.withColumn("stratum", F.coalesce("lang", F.lit(""))).join(
        F.broadcast(cutoffs) if few else cutoffs, "stratum", "left")
    exceeded = _exceeds(F.array(*map(F.expr, RULES.values())), F.col("cutoffs"))
    return joined.withColumn("kept", ~(F.col("base_failed") | F.coalesce(exceeded, F.lit(False)))).drop("stratum", "cutoffs")


def _needed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "lang", "text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs certified on the labelled ones."""
    measured = cut_lineage(measure(_needed(read_table(spark, folder, "documents"))).drop("text"))
    verdicts = judge(measured, certified_cutoffs(measured, read_table(spark, folder, "labels")))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "lang", "n_capitals", "n_marks")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged.

    Each document is measured once, where it is read, and written with its
    measures: certifying the cutoffs and judging by them both read that, so
    texts are never shuffled.
    """
    own = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "lang", "text")
    measured = cut_lineage(measure(rows).drop("text"))
    return judge(measured, certified_cutoffs(measured, labels)).filter("kept").select(*own)
