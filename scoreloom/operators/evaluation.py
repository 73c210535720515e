"""Model evaluation and score scaling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import running_aggregates
from .skew import salted_join


# Points scale: this many points double the odds of being good; odds of 1 to 15 for bad have 600 points.
POINTS_TO_DOUBLE = 60.0
BASE_SCORE = 600.0
BASE_ODDS = 1 / 15


def p_to_score(p, pdo: float = POINTS_TO_DOUBLE, base: float = BASE_SCORE, odds: float = BASE_ODDS) -> Column:
    """Scorecard points A - B ln(p / (1 - p)), B = pdo / ln 2, A = base + B ln(odds).

    Rounded half to even; NULL when p is 0 or 1 (infinite odds).
    """
    p = F.col(p) if isinstance(p, str) else p
    b = pdo / math.log(2)
    a = base + b * math.log(odds)
    inside = (p > 0) & (p < 1)
    return F.when(inside, F.bround(F.lit(a) - F.lit(b) * F.log(p / (1 - p)), 0)).cast("double")


def auc_exact(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """(by..., n1, n0, auc): Mann-Whitney form with average ranks for tied scores.

    One row, or one row per group of ``by``. Works from value counts; the
    running count over distinct scores is the skew-safe ``running_aggregates``
    (range slices), so no single task sees all scores of a group.
    """
    by = list(by or [])
    rows = df.where(F.col(score).isNotNull()).select(*by, F.col(score).cast("double").alias("s"),
                                                     F.col(label).cast("int").alias("y"))
    keys = by or ["_k"]
    counts = rows.groupBy(*by, "s").agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("y") == 1).alias("pos"))
    if not by:
        counts = counts.withColumn("_k", F.lit(0))
    run = running_aggregates(counts, keys, ["s"], sums=["c"], pos_col="_vpos")
    avg_rank = F.col("run_sum_c") - F.col("c") + (F.col("c") + 1) / 2.0
    aggs = [F.sum(F.col("pos") * avg_rank).alias("rsum"), F.sum("pos").alias("n1"),
            F.sum(F.col("c") - F.col("pos")).alias("n0")]
    agg = run.groupBy(*by).agg(*aggs) if by else run.agg(*aggs)
    n1, n0 = F.col("n1"), F.col("n0")
    agg = agg.select(*by, F.coalesce(n1, F.lit(0)).cast("bigint").alias("n1"),
                     F.coalesce(n0, F.lit(0)).cast("bigint").alias("n0"), "rsum")
    return agg.select(*by, "n1", "n0", F.when((n1 > 0) & (n0 > 0),
                                              (F.col("rsum") - n1 * (n1 + 1) / 2.0) / (n1 * n0)).alias("auc"))


def separation(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """(by..., auc, ks): how well a score tells labels 1 and 0 apart, where low scores point to label 1.

    ``ks`` is the largest distance between the shares of both labels at or below
    a score. Both are NULL where a label is absent. Like ``auc_exact``, it works
    from running counts over the distinct scores.
    """
    counts = (df.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).cast("double").alias("s"))
              .agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col(label) == 1).alias("bad")))
    run = running_aggregates(counts, by, ["s"], sums=["c", "bad"], pos_col="_place")
    totals = run.groupBy(*by).agg(F.sum("bad").alias("n1"), F.sum(F.col("c") - F.col("bad")).alias("n0"))
    both = salted_join(run, totals.where((F.col("n1") > 0) & (F.col("n0") > 0)), by, spread_by=["s"])
    good, good_so_far = F.col("c") - F.col("bad"), F.col("run_sum_c") - F.col("run_sum_bad")
    distance = F.abs(F.col("run_sum_bad") / F.col("n1") - good_so_far / F.col("n0"))
    # Pairs of a label-1 row and a label-0 row with a higher score; equal scores count half.
    ordered = F.col("bad") * (F.col("n0") - good_so_far + good / 2)
    return both.groupBy(*by).agg((F.sum(ordered) / F.first(F.col("n1") * F.col("n0"))).alias("auc"),
                                 F.max(distance).alias("ks"))


def accuracy_by_group(df: DataFrame, group: str, prediction: str, label: str) -> DataFrame:
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"))
