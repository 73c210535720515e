"""Binning, weight of evidence, information value and stability.

Edges are fitted with one wide aggregation (one row, one edge array per
feature) and attached to the long table by a broadcast join whose size is
the number of features. Everything downstream works on the long form
(id, feature, bin, label[, month]) with grouped aggregations that combine
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lookup import lookup_join
from .quantiles import exact_percentiles


def to_long(df: DataFrame, id_col: str, features: list[str], value_type: str = "double",
            keep: list[str] = ()) -> DataFrame:
    """Unpivot ``features`` into (id, feature, x[, keep...])."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast(value_type).alias("x")) for f in features]))
    return (df.select(id_col, *keep, cells.alias("_c"))
            .select(id_col, F.col("_c.feature").alias("feature"), F.col("_c.x").alias("x"), *keep))


def _edge_table(spark, edges: dict, features: list[str]) -> DataFrame:
    return spark.createDataFrame([(f, edges.get(f)) for f in features], "feature string, edges array<double>")


def quantile_edges(df: DataFrame, features: list[str], bins: int = 6, exact: bool = True) -> DataFrame:
    """(feature, edges): quantiles at 1/bins .. (bins-1)/bins of non-NULL values, duplicates removed.

    ``exact`` uses linear interpolation between order statistics, computed by
    ``exact_percentiles`` (value counts and running positions, no task holds a
    whole column); otherwise ``percentile_approx``.
    """
    if exact:
        cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                                    for f in features]))
        long = df.select(cells.alias("_c")).select("_c.feature", "_c.x")
        got = exact_percentiles(long, ["feature"], "x", [i / bins for i in range(1, bins)])
        # one row per feature
        edges = {r["feature"]: r["edges"] for r in got.select("feature", F.array_distinct("values").alias("edges"))
                 .collect()}
        return _edge_table(df.sparkSession, edges, features)
    probs = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    aggs = [F.array_distinct(F.percentile_approx(F.col(f).cast("double"), probs, 100_000).cast("array<double>"))
            .alias(f) for f in features]
    row = df.agg(*aggs).first()
    return _edge_table(df.sparkSession, {f: row[f] for f in features}, features)


def step_edges(df: DataFrame, feature: str, bins: int = 6) -> tuple[list[float], float, float]:
    """Inner equal-width edges min + i*w (i = 1..bins-1) of a feature's non-NULL values."""
    row = df.agg(F.min(F.col(feature).cast("double")).alias("lo"),
                 F.max(F.col(feature).cast("double")).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return [], lo, hi
    w = (hi - lo) / bins
    return [lo + i * w for i in range(1, bins)], lo, hi


def bin_index(x, edges) -> F.Column:
    """Number of edges <= x (left-closed bins, 0-based); -1 when x is NULL."""
    return F.when(x.isNull(), F.lit(-1)).otherwise(F.size(F.filter(edges, lambda e: e <= x))).cast("int")


def apply_edges(long: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``bin`` to a long (.., feature, x, ..) table from a per-feature edge table."""
    joined = long.join(F.broadcast(edges), on="feature", how="left")
    return joined.withColumn("bin", bin_index(F.col("x"), F.col("edges"))).drop("edges")


def interval_labels(edges: list[float]) -> list[str]:
    """'00.[-inf ~ e1)', '01.[e1 ~ e2)', ..., last upper bound 'inf'."""
    bounds = ["-inf"] + [_fmt(e) for e in edges] + ["inf"]
    return [f"{i:02d}.[{bounds[i]} ~ {bounds[i + 1]})" for i in range(len(edges) + 1)]


def _fmt(v: float) -> str:
    return repr(float(v))


def step_bins(df: DataFrame, id_col: str, feature: str, bins: int = 6) -> DataFrame:
    """(id, bin, label) of equal-width bins; NULL bin and label for NULL values."""
    edges, _, _ = step_edges(df, feature, bins)
    x = F.col(feature).cast("double")
    b = F.when(x.isNull(), F.lit(None)).otherwise(
        sum((F.when(x >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))).cast("int")
    labels = interval_labels(edges)
    label = F.element_at(F.array(*[F.lit(s) for s in labels]), b + 1)
    return df.select(id_col, b.alias("bin"), F.when(b.isNotNull(), label).alias("label"))


def crosstab_with_totals(binned: DataFrame, level: str, label: str) -> DataFrame:
    """(level, n0, n1, all) per non-NULL level plus an 'All' row (grouping sets)."""
    y = F.col(label)
    counted = (binned.where(F.col(level).isNotNull())
               .rollup(level).agg(F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1"),
                                  F.grouping(level).alias("_g")))
    return counted.select(F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col(level)).alias("level"),
                          "n0", "n1", (F.col("n0") + F.col("n1")).alias("all"))


def iv_table(binned: DataFrame, level: str, label: str, varname: str) -> DataFrame:
    """Good/bad counts, shares, WOE and IV per level plus 'All'; n counts NULL levels too."""
    n = binned.count()
    ct = crosstab_with_totals(binned, level, label)
    tot = Window.partitionBy()  # the table has one row per level: tiny by construction
    all_bad = F.max(F.when(F.col("level") == "All", F.col("n1"))).over(tot)
    all_good = F.max(F.when(F.col("level") == "All", F.col("n0"))).over(tot)
    is_all = F.col("level") == "All"
    t = ct.select(
        F.lit(varname).alias("varname"), F.col("level").alias("var_level"),
        F.col("n0").alias("good"), F.col("n1").alias("bad"), F.col("all").alias("total"),
        (F.col("all") / F.lit(n)).alias("factor_per"),
        F.try_divide(F.col("n1"), F.col("all")).alias("bad_per"),
        F.try_divide(F.col("n1"), all_bad).alias("p"), F.try_divide(F.col("n0"), all_good).alias("q"),
        is_all.alias("_all"))
    t = t.withColumn("woe", F.when(F.col("_all"), F.lit(0.0))
                     .when((F.col("p") > 0) & (F.col("q") > 0), F.log(F.col("p") / F.col("q"))))
    contrib = F.when(~F.col("_all") & F.col("woe").isNotNull(), (F.col("p") - F.col("q")) * F.col("woe"))
    t = t.withColumn("iv", F.coalesce(F.sum(contrib).over(tot), F.lit(0.0)))
    return t.select("varname", "var_level", "good", "bad", "total", "factor_per", "bad_per", "p", "q", "woe", "iv")


def information_value(long_levels: DataFrame, level: str = "level", label: str = "y") -> DataFrame:
    """(feature, iv) with p, q the bad and good shares per level over all rows of the feature."""
    y = F.col(label)
    cells = long_levels.groupBy("feature", level).agg(F.count_if(y == 1).alias("b"), F.count_if(y == 0).alias("g"))
    per = Window.partitionBy("feature")
    cells = cells.select("feature", F.try_divide("b", F.sum("b").over(per)).alias("p"),
                         F.try_divide("g", F.sum("g").over(per)).alias("q"))
    term = F.when((F.col("p") > 0) & (F.col("q") > 0), (F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q")))
    return cells.groupBy("feature").agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("iv"))


def woe_fit(train_long: DataFrame, label: str = "y") -> DataFrame:
    """Level-to-WOE table (feature, level, woe) with add-one smoothing.

    Totals are summed per feature and broadcast (one row each), so the levels of
    a feature, however many, are never gathered in one task.
    """
    y = F.col(label)
    cells = train_long.groupBy("feature", "level").agg(F.count_if(y == 1).alias("b"), F.count_if(y == 0).alias("g"))
    totals = cells.groupBy("feature").agg(F.sum("b").alias("all_b"), F.sum("g").alias("all_g"))
    woe = F.log(((F.col("b") + 1) / (F.col("all_b") + 2)) / ((F.col("g") + 1) / (F.col("all_g") + 2)))
    return cells.join(F.broadcast(totals), "feature").select("feature", "level", woe.alias("woe"))


def apply_mapping(long: DataFrame, mapping: DataFrame, value: str, default, id_col: str) -> DataFrame:
    joined = lookup_join(long, mapping, ["feature", "level"], spread_by=[id_col, "feature"])
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def psi(binned: DataFrame, is_base: str = "is_base") -> DataFrame:
    """(feature, psi): sum over bins present on both sides of (t - b) ln(t / b)."""
    base = F.col(is_base)
    cells = binned.groupBy("feature", "bin").agg(F.count_if(base).alias("cb"), F.count_if(~base).alias("ct"))
    per = Window.partitionBy("feature")
    cells = cells.select("feature", F.try_divide("cb", F.sum("cb").over(per)).alias("b"),
                         F.try_divide("ct", F.sum("ct").over(per)).alias("t"))
    term = F.when((F.col("b") > 0) & (F.col("t") > 0), (F.col("t") - F.col("b")) * F.log(F.col("t") / F.col("b")))
    return cells.groupBy("feature").agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("psi"))


def badrate_by_month(binned: DataFrame, label: str = "y") -> DataFrame:
    return (binned.where(F.col("month").isNotNull())
            .groupBy("feature", "bin", "month")
            .agg(F.avg(F.col(label).cast("double")).alias("bad_rate"), F.count(F.lit(1)).alias("rows")))


def rank_variation(by_month: DataFrame) -> DataFrame:
    """Mean over bins of the sample std (over months) of the bin's average rank by bad rate."""
    w = Window.partitionBy("feature", "month").orderBy("bad_rate")
    peers = Window.partitionBy("feature", "month", "bad_rate")
    ranked = by_month.withColumn("r", F.rank().over(w) + (F.count(F.lit(1)).over(peers) - 1) / 2.0)
    per_bin = ranked.groupBy("feature", "bin").agg(F.stddev_samp("r").alias("sd"))
    return (per_bin.groupBy("feature").agg(F.avg("sd").alias("variation"))
            .select("feature", "variation", F.coalesce(F.col("variation") < 0.8, F.lit(False)).alias("keep")))
