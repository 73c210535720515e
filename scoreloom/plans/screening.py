"""Jobs that look for what separates good applications from bad ones: features and rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators import binning as B
from ..operators.rules import mine_rules
from ..session import cut_lineage, new_output_dir
from . import scorecard as S


def feature_screening(spark, base_dir, base_rows: int = 500):
    """Information value, stability and steadiness of every feature, and whether it enters the model.

    All three come from one table of counts per feature, bin and month. The
    applications, reduced to the kept features, are written.
    """
    apps = S.load_applications(spark, base_dir)
    features = S.features_of(apps)
    edges = {r.feature: r.edges or [] for r in B.quantile_edges(apps, S.NUMERIC, 6).collect()}
    last = apps.select(S.ID).orderBy(S.ID).limit(base_rows).agg(F.max(S.ID)).first()[0]

    def binned(f):
        if f in edges:
            return B.bin_index(F.col(f), F.array(*map(F.lit, edges[f])).cast("array<double>")).cast("string")
        return F.col(f).cast("string")

    cells = apps.select(S.MONTH, S.LABEL, (F.col(S.ID) <= F.lit(last)).alias("is_base"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), binned(f).alias("bin")) for f in features])).alias("c"))
    counts = cut_lineage(cells.groupBy("c.feature", "c.bin", S.MONTH).agg(
        F.count_if(F.col(S.LABEL) == 1).alias("bad"), F.count_if(F.col(S.LABEL) == 0).alias("good"),
        F.count_if("is_base").alias("base"), F.count_if(~F.col("is_base")).alias("rest")))
    sides = ["bad", "good", "base", "rest"]
    per_bin = counts.groupBy("feature", "bin").agg(*[F.sum(c).alias(c) for c in sides])
    totals = counts.groupBy("feature").agg(*[F.sum(c).alias(f"all_{c}") for c in sides])  # one row per feature
    share = {c: F.try_divide(F.col(c), F.col(f"all_{c}")) for c in sides}

    def divergence(p, q):
        term = F.when((F.col(p) > 0) & (F.col(q) > 0), (share[p] - share[q]) * F.log(share[p] / share[q]))
        return F.coalesce(F.sum(term), F.lit(0.0))

    values = per_bin.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        divergence("bad", "good").alias("iv"), divergence("rest", "base").alias("psi"))
    monthly = counts.where(F.col(S.MONTH).isNotNull()).select(
        "feature", "bin", S.MONTH, F.try_divide(F.col("bad"), F.col("bad") + F.col("good")).alias("bad_rate"))
    variation = B.rank_variation(monthly).drop("keep")
    keep = F.coalesce((F.col("iv") > 0.1) & (F.col("psi") < 0.1) & (F.col("variation") < 0.8), F.lit(False))
    report = cut_lineage(values.join(variation, "feature", "left").select("feature", "iv", "psi", "variation", keep.alias("keep")))
    kept = {r.feature for r in report.where("keep").collect()}
    apps.select(S.ID, S.MONTH, S.LABEL, *[f for f in features if f in kept]).write.parquet(
        new_output_dir(spark, "feature_screening") + "/applications")
    return report


def rule_mining(spark, base_dir):
    """Hits, bad rate and lift of every rule of one or two conditions that some application meets."""
    apps = S.load_applications(spark, base_dir)
    categorical = [f for f in S.features_of(apps) if f not in S.NUMERIC]
    found = mine_rules(apps, S.NUMERIC, categorical, S.LABEL, S.ID)
    overall = apps.agg(F.avg(F.col(S.LABEL).cast("double"))).first()[0]
    return found.withColumn("bad_rate", F.col("bads") / F.col("hits")).withColumn(
        "lift", F.try_divide("bad_rate", F.lit(overall)))
