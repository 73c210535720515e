"""Scorecards: points for every level of every feature, which add up to an applicant's score.

Numeric features are cut into quantile bins, other features keep their exact
texts as levels. A level's weight of evidence, standardised over the fit rows,
enters a logistic regression; its points are that term on the points scale. A
saved card scores rows that it has never seen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .binning import bin_index, quantile_edges
from .evaluation import BASE_ODDS, BASE_SCORE, POINTS_TO_DOUBLE
from .logistic import fit_logistic
from .lookup import lookup_join

# Points of odds 1, and points for each unit of log odds.
PER_LOG_ODDS = POINTS_TO_DOUBLE / math.log(2)
AT_EVEN_ODDS = BASE_SCORE + PER_LOG_ODDS * math.log(BASE_ODDS)

BASE = "base"

# Levels of a feature that are looked up inside the row; features with more are joined.
INLINE_LEVELS = 64


def with_levels(rows: DataFrame, edges: dict[str, list[float] | None], keep: list[str]) -> DataFrame:
    """``keep`` and one text column per feature: its bin number where it has edges (-1: missing), else its text."""
    def level(feature: str, cuts: list[float] | None) -> Column:
        if cuts is None:
            return F.coalesce(F.col(feature).cast("string"), F.lit("nan"))
        x = F.col(feature).cast("double")
        return bin_index(F.nanvl(x, F.lit(None)), F.array(*map(F.lit, cuts)).cast("array<double>")).cast("string")

    return rows.select(*keep, *[level(f, cuts).alias(f) for f, cuts in edges.items()])


def attach_values(rows: DataFrame, table: DataFrame, features: list[str], value: str, default: dict[str, float],
                  key: str) -> DataFrame:
    """``rows`` with ``{feature}_{value}``: the value of the feature's level in ``table`` (feature, level, value).

    Nothing is melted: the few levels of a usual feature are compared inside the
    row, and a feature with many levels is joined on its own column.
    """
    sizes = {r.feature: r["count"] for r in table.groupBy("feature").count().collect()}
    few = [f for f in features if sizes.get(f, 0) <= INLINE_LEVELS]
    inline: dict[str, list] = {f: [] for f in few}
    for r in table.filter(F.col("feature").isin(few)).select("feature", "level", value).collect():
        inline[r.feature] += [F.lit(r.level), F.lit(r[value])]
    found = {f: F.create_map(*pairs)[F.col(f)] if pairs else F.lit(None).cast("double") for f, pairs in inline.items()}
    for f in features:
        if f not in few:
            levels = table.filter(F.col("feature") == f).select(F.col("level").alias(f), F.col(value).alias(f"_{f}"))
            rows = lookup_join(rows, levels, [f], spread_by=[key])
            found[f] = F.col(f"_{f}")
    rows = rows.withColumns({f"{f}_{value}": F.coalesce(found[f], F.lit(default[f])) for f in features})
    return rows.drop(*[f"_{f}" for f in features if f not in few])


def fit_card(rows: DataFrame, numeric: list[str], categorical: list[str], label: str, fit: str, key: str,
             folder: str, bins: int = 6) -> None:
    """Fit a card for label 1 on the rows where ``fit`` is true and save it to ``folder``.

    ``levels`` there has, for each level in any row and for ('base', 'base'), the
    fit rows, their bad rate, the weight of evidence and the points; ``features``
    has each feature's edges and the points of a level that the card doesn't know.
    Without fit rows of both labels no odds exist, and all points are missing.
    """
    spark = rows.sparkSession
    features = numeric + categorical
    edges: dict[str, list[float] | None] = dict.fromkeys(categorical)
    edges = {r.feature: r.edges or [] for r in quantile_edges(rows.filter(fit), numeric, bins).collect()} | edges
    levelled = with_levels(rows, edges, [key, label, fit])
    cells = levelled.select(F.col(label).alias("_y"), F.col(fit).alias("_fit"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in features])).alias("c"))
    counts = cut_lineage(cells.groupBy("c.feature", "c.level").agg(
        F.count_if("_fit").alias("n"), F.count_if(F.col("_fit") & (F.col("_y") == 1)).alias("bad")))
    n, bad = rows.filter(fit).agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    woe = F.log((F.col("bad") + 1) / (bad + 2)) - F.log((F.col("n") - F.col("bad") + 1) / (n - bad + 2))
    coded = counts.withColumn("woe", F.when(F.col("n") > 0, woe).otherwise(0.0))
    used = coded.filter("n > 0")
    means = used.groupBy("feature").agg((F.sum(F.col("n") * F.col("woe")) / n).alias("mean"),
                                        (F.min("woe") == F.max("woe")).alias("constant"))
    scales = {r.feature: (r.mean, 0.0 if r.constant else math.sqrt(r.variance)) for r in used.join(F.broadcast(means), "feature")
              .groupBy("feature", "mean", "constant")
              .agg((F.sum(F.col("n") * (F.col("woe") - F.col("mean")) ** 2) / n).alias("variance")).collect()}
    scale = F.broadcast(spark.createDataFrame([(f, *scales.get(f, (0.0, 0.0))) for f in features],
                                              "feature string, mean double, deviation double"))
    coded = cut_lineage(coded.join(scale, "feature").withColumn("standard", F.when(
        F.col("deviation") > 0, (F.col("woe") - F.col("mean")) / F.col("deviation")).otherwise(0.0)))

    weights, base = [None] * len(features), None
    if 0 < bad < n:
        design = attach_values(levelled.filter(fit), coded.filter("n > 0"), features, "standard", dict.fromkeys(features, 0.0), key)
        design = cut_lineage(design.select(F.array(*[f"{f}_standard" for f in features]).alias("x"),
                                           F.col(label).cast("double").alias("y")))
        found, intercept = fit_logistic(design, len(features), start=math.log(bad / (n - bad)))
        weights, base = [float(w) for w in found], AT_EVEN_ODDS - PER_LOG_ODDS * intercept
    unseen = {f: None if w is None else PER_LOG_ODDS * w * scales[f][0] / scales[f][1] if scales[f][1] else 0.0
              for f, w in zip(features, weights)}
    weight = F.broadcast(spark.createDataFrame(list(zip(features, weights)), "feature string, weight double"))
    points = coded.join(weight, "feature").select(
        "feature", "level", "n", F.when(F.col("n") > 0, F.col("bad") / F.col("n")).alias("bad_rate"), "woe",
        (-PER_LOG_ODDS * F.col("weight") * F.col("standard")).alias("points"))
    total = spark.createDataFrame([(BASE, BASE, n, bad / n if n else None, None, base)],
                                  "feature string, level string, n long, bad_rate double, woe double, points double")
    points.unionByName(total).write.parquet(f"{folder}/levels")
    spark.createDataFrame([(i, f, edges[f], unseen[f]) for i, f in enumerate(features)],
                          "place int, feature string, edges array<double>, unseen double").write.parquet(f"{folder}/features")


def score_rows(rows: DataFrame, folder: str, key: str, keep: list[str] = ()) -> DataFrame:
    """``key``, ``keep``, ``score`` (unrounded) and ``parts`` (feature, level, points) of every row, by a saved card."""
    spark = rows.sparkSession
    features = spark.read.parquet(f"{folder}/features").orderBy("place").collect()
    levels = spark.read.parquet(f"{folder}/levels")
    base = levels.filter(F.col("feature") == BASE).first().points
    names = [r.feature for r in features]
    levelled = with_levels(rows, {r.feature: r.edges for r in features}, [key, *keep])
    pointed = attach_values(levelled, levels, names, "points", {r.feature: r.unseen for r in features}, key)
    parts = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level"), F.col(f"{f}_points").alias("points"))
                      for f in names])
    score = F.lit(base).cast("double")
    for f in names:
        score = score + F.col(f"{f}_points")
    return pointed.select(key, *keep, score.alias("score"), parts.alias("parts"))


def bad_probability(score) -> Column:
    """Probability of label 1 at an unrounded score."""
    return 1 / (1 + F.exp((F.col(score) - AT_EVEN_ODDS) / PER_LOG_ODDS))
