"""Jobs around the scorecard itself: its points, the scores it gives, and what follows from them.

A card is fitted on all applications except those of the hold-out month, saved,
and read back to score every application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cards as CD
from ..operators.binning import bin_index, quantile_edges
from ..operators.evaluation import separation
from ..session import cut_lineage, new_output_dir
from . import scorecard as S


def _applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications with ``fit``: true outside the hold-out month."""
    apps = S.load_applications(spark, base_dir)
    return apps.withColumn("fit", F.coalesce(F.col(S.MONTH) != S.OOT_MONTH, F.lit(True)))


def _fitted(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, str]:
    """Applications, and the folder of the card fitted on them."""
    apps = _applications(spark, base_dir)
    folder = new_output_dir(spark, job)
    categorical = [f for f in S.features_of(apps) if f not in (*S.NUMERIC, "fit")]
    CD.fit_card(apps, S.NUMERIC, categorical, S.LABEL, "fit", S.ID, f"{folder}/card")
    return apps, folder


def _scored(apps: DataFrame, folder: str) -> DataFrame:
    return CD.score_rows(apps, f"{folder}/card", S.ID, [S.MONTH, S.LABEL, "fit"])


def scorecard_points(spark, base_dir):
    """The card: points of every level of every feature, and the base points that all applicants get.

    AUC on the hold-out month is written beside the saved card.
    """
    apps, folder = _fitted(spark, base_dir, "scorecard_points")
    held_out = _scored(apps.where(~F.col("fit")), folder)
    separation(held_out, "score", S.LABEL, [S.MONTH]).write.parquet(f"{folder}/holdout_auc")
    return spark.read.parquet(f"{folder}/card/levels")


def scorecard_monitoring(spark, base_dir):
    """Per month: bad rate, mean score, separation of good and bad, and drift of scores from the fit rows."""
    apps, folder = _fitted(spark, base_dir, "scorecard_monitoring")
    scores = cut_lineage(_scored(apps, folder).drop("parts"))
    edges = quantile_edges(scores.where("fit"), ["score"], 6).first().edges or []
    binned = scores.withColumn("bin", bin_index(F.col("score"), F.array(*map(F.lit, edges)).cast("array<double>")))
    months = binned.where(F.col(S.MONTH).isNotNull())
    # Both sides are reduced to counts per bin before they meet.
    base = binned.where("fit").groupBy("bin").agg(F.count("*").alias("rows"))
    cells = months.groupBy(S.MONTH, "bin").agg(F.count("*").alias("rows"))
    drift = _drift(cells, base)
    summary = months.groupBy(S.MONTH).agg(F.count("*").alias("n"), F.avg(F.col(S.LABEL).cast("double")).alias("bad_rate"),
                                          F.avg("score").alias("mean_score"))
    return (summary.join(separation(months, "score", S.LABEL, [S.MONTH]), S.MONTH, "left").join(drift, S.MONTH)
            .select(S.MONTH, "n", "bad_rate", "mean_score", "auc", "ks", "psi"))


def _drift(cells: DataFrame, base: DataFrame) -> DataFrame:
    """(month, psi) from row counts per month and bin, and per bin of the fit rows: a handful of rows a month."""
    share = lambda window: F.col("rows") / F.sum("rows").over(window)
    b = base.select("bin", share(Window.partitionBy()).alias("b"))
    t = cells.select(S.MONTH, "bin", share(Window.partitionBy(S.MONTH)).alias("t"))
    term = (F.col("t") - F.col("b")) * F.log(F.col("t") / F.col("b"))
    return t.join(F.broadcast(b), "bin", "left").groupBy(S.MONTH).agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("psi"))


def score_reasons(spark, base_dir):
    """Rounded score of every application, and its features that lose points against the average applicant."""
    apps, folder = _fitted(spark, base_dir, "score_reasons")
    losses = F.filter("parts", lambda part: part["points"] < 0)
    ranked = F.array_sort(F.transform(losses, lambda p: F.struct(p["points"].alias("points"), p["feature"].alias("feature"),
                                                                 p["level"].alias("level"))))
    reasons = F.transform(ranked, lambda p: F.struct(p["feature"].alias("feature"), p["level"].alias("level"),
                                                     p["points"].alias("points")))
    return _scored(apps, folder).select(S.ID, F.bround("score", 0).alias("score"), reasons.alias("reasons"))


def approval_cutoffs(spark, base_dir):
    """Approvals, and their bad rate, for every possible score limit, on the fit rows and the hold-out month.

    Applications are counted by rounded score first; all that follows works on
    one row per whole score.
    """
    apps, folder = _fitted(spark, base_dir, "approval_cutoffs")
    sample = F.when(F.col("fit"), "fit").otherwise("oot").alias("sample")
    counts = cut_lineage(_scored(apps, folder).groupBy(sample, F.bround("score", 0).cast("int").alias("cutoff")).agg(
        F.count("*").alias("rows"), F.count_if(F.col(S.LABEL) == 1).alias("bads")).where("cutoff IS NOT NULL"))
    limits = counts.agg(F.min("cutoff").alias("low"), (F.max("cutoff") + 1).alias("high")).where("low IS NOT NULL")
    grid = counts.select("sample").distinct().crossJoin(F.broadcast(limits)).select(
        "sample", F.explode(F.sequence("low", "high")).alias("cutoff"))
    filled = grid.join(counts, ["sample", "cutoff"], "left").na.fill(0, ["rows", "bads"])
    whole = Window.partitionBy("sample")
    passing = whole.orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = filled.select("sample", "cutoff", F.sum("rows").over(passing).alias("approved"),
                           F.sum("bads").over(passing).alias("bad"), F.sum("rows").over(whole).alias("all"),
                           F.sum("bads").over(whole).alias("all_bad"))
    good, all_good = F.col("approved") - F.col("bad"), F.col("all") - F.col("all_bad")
    return totals.select("sample", "cutoff", "approved", (F.col("approved") / F.col("all")).alias("approval_rate"),
                         F.try_divide("bad", "approved").alias("bad_rate"),
                         F.try_divide(F.col("all_bad") - F.col("bad"), "all_bad").alias("bads_declined"),
                         F.try_divide(all_good - good, all_good).alias("goods_declined"))
