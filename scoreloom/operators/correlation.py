"""Correlation, collinearity and univariate tests of numeric features."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import safe_corr
from ..session import cut_lineage
from .sequence import running_aggregates
from .skew import salted_join


def _pairs(features: list[str]):
    return [(a, b) for i, a in enumerate(features) for b in features[i:]]


def pearson_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """(f1, f2, r, n) for every ordered pair, each on rows where both are present (one pass)."""
    aggs = []
    for i, (a, b) in enumerate(_pairs(features)):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [safe_corr(x, y).alias(f"r{i}"), F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, (a, b) in enumerate(_pairs(features)):
        r = row[f"r{i}"] if row[f"n{i}"] >= 2 else None
        out.append((a, b, r, row[f"n{i}"]))
        if a != b:
            out.append((b, a, r, row[f"n{i}"]))
    return df.sparkSession.createDataFrame(out, "f1 string, f2 string, r double, n bigint")


def pair_long(df: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    """(id, pair, a, b) rows of every unordered pair's complete rows."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for i, (a, b) in enumerate(_pairs(features))]))
    return (df.select(id_col, cells.alias("_c")).select(id_col, "_c.pair", "_c.a", "_c.b")
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()))


def average_ranks(counts: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """(keys, value, rank): 1-based average rank of each distinct value within ``keys``.

    ``counts`` says in ``weight`` how often values occur. Rank = rows below +
    (count + 1) / 2. The running count is the skew-safe ``running_aggregates``
    over distinct values, so even one key with a vast number of distinct values
    is ranked by many tasks.
    """
    counts = counts.groupBy(*keys, value).agg(F.sum(weight).alias("_c"))
    run = running_aggregates(counts, keys, [value], sums=["_c"], pos_col="_vpos")
    return run.select(*keys, value, (F.col("run_sum__c") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias("rank"))


def spearman_matrix(df: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    """(f1, f2, r, n) for every ordered pair of features: the correlation of average ranks on the pair's complete rows.

    Rows are first reduced to distinct pairs of values with their number, which
    is all that later steps read.
    """
    cells = cut_lineage(pair_long(df, id_col, features).groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("w")))
    ranked = cells
    for value, other in (("a", "b"), ("b", "a")):
        ranks = average_ranks(cells, ["pair"], value, "w").withColumnRenamed("rank", f"rank_{value}")
        ranked = salted_join(ranked, ranks, ["pair", value], spread_by=[other])
    # One row per pair of features. Ranks of n rows have the mean (n + 1) / 2.
    sizes = F.broadcast(cells.groupBy("pair").agg(F.sum("w").alias("n")))
    a, b = (F.col(f"rank_{value}") - (F.col("n") + 1) / 2 for value in "ab")
    w = F.col("w")
    agg = ranked.join(sizes, "pair").groupBy("pair").agg(
        F.try_divide(F.sum(w * a * b), F.sqrt(F.sum(w * a * a)) * F.sqrt(F.sum(w * b * b))).alias("r"), F.sum(w).alias("n")).collect()
    got = {r["pair"]: (r["r"] if r["n"] >= 2 else None, r["n"]) for r in agg}
    out = []
    for i, (a, b) in enumerate(_pairs(features)):
        r, n = got.get(i, (None, 0))
        out.append((a, b, r, n))
        if a != b:
            out.append((b, a, r, n))
    return df.sparkSession.createDataFrame(out, "f1 string, f2 string, r double, n bigint")


def student_t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    if math.isinf(t):
        return 0.0
    return _betainc(df / 2.0, 0.5, df / (df + t * t))


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in range(1, 500):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c if abs(1.0 + num / c) > tiny else tiny
        f *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c if abs(1.0 + num / c) > tiny else tiny
        f *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return math.exp(ln_front) * f / a


def pearson_with_pvalue(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row (n, r, p): n and r by one aggregation; p in closed form on that single row."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    row = df.agg(F.count_if(both).alias("n"), safe_corr(x, y).alias("r")).first()
    n, r = row["n"], row["r"]
    if r is None or n < 3:
        p = None
    elif abs(r) >= 1.0:
        p = 0.0
    else:
        p = student_t_two_sided(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
    return df.sparkSession.createDataFrame([(n, r, p)], "n bigint, r double, p double")


def gram_vif(df: DataFrame, features: list[str]) -> DataFrame:
    """VIF_i = G_ii (G^-1)_ii of the uncentred Gram matrix over complete rows (one pass, k x k on the driver)."""
    complete = df.where(F.lit(True) if not features else
                        F.expr(" AND ".join(f"`{f}` IS NOT NULL" for f in features)))
    aggs = [F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"g_{i}_{j}")
            for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
    row = complete.agg(*aggs).first()
    k = len(features)
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    try:
        inv = np.linalg.inv(g)
        if not np.all(np.isfinite(inv)) or np.linalg.cond(g) > 1e15:
            raise np.linalg.LinAlgError
        vifs = [float(g[i, i] * inv[i, i]) for i in range(k)]
    except np.linalg.LinAlgError:
        vifs = [None] * k
    rows = [(f, v, (v is not None and v < 10)) for f, v in zip(features, vifs)]
    return df.sparkSession.createDataFrame(rows, "feature string, vif double, keep boolean")


def chi2_scores(df: DataFrame, features: list[str], label: str, k: int = 5) -> DataFrame:
    """Chi-square with per-class feature sums as observed counts; NULL as 0; top k selected."""
    y = F.col(label)
    per_class = df.groupBy(y.alias("c")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(F.coalesce(F.col(f).cast("double"), F.lit(0.0))).alias(f)
                                          for f in features])
    cells = per_class.select("c", "rows", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("o")) for f in features])).alias("_c")
    ).select("c", "rows", "_c.feature", "_c.o")
    from pyspark.sql import Window
    per_f = Window.partitionBy("feature")
    e = F.col("rows") / F.sum("rows").over(per_f) * F.sum("o").over(per_f)
    scored = cells.withColumn("e", e).groupBy("feature").agg(
        F.sum(F.try_divide((F.col("o") - F.col("e")) ** 2, F.col("e"))).alias("chi2"))
    w = Window.orderBy(F.col("chi2").desc_nulls_last(), F.col("feature"))
    return scored.select("feature", "chi2", F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("selected", F.col("rank") <= k)


def _dense_codes(cells: DataFrame, value: str) -> DataFrame:
    """(pair, value, code): 0-based position of each distinct value within its pair."""
    values = cells.select("pair", value).distinct()
    run = running_aggregates(values, ["pair"], [value], pos_col="_code")
    return run.select("pair", value, F.col("_code").alias(f"{value}_code"))


def kendall_matrix(df: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    """(f1, f2, tau_b, n) for every ordered pair of features on the pair's complete rows.

    tau_b = (C - D) / sqrt((P - Tx)(P - Ty)). Tied pairs (Tx, Ty, Txy) come
    from value counts, and C = P - Tx - Ty + Txy - D, so only the discordant
    count D needs pairs of rows, and those are never formed. Values are coded
    by dense rank; a pair of rows with x_i < x_j and y_i > y_j differs first
    (from the top bit) at exactly one bit level Lx of the x codes and one
    level Ly of the y codes, with equal code prefixes above both levels, and
    there row i has bits (0, 1) and row j has bits (1, 0). Every row is
    therefore emitted once per (Lx, Ly) with its prefixes, and D is the sum
    over (pair, Lx, Ly, prefixes) of count(0, 1) * count(1, 0): a plain sum
    aggregation that combines map-side, so a hot prefix is never a hot task.
    Rows are first reduced to distinct (a, b) cells with a weight.
    """
    spark = df.sparkSession
    pairs = _pairs(features)
    cells = pair_long(df, id_col, features).groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("w"))
    cells = cut_lineage(cells)
    coded = salted_join(cells, _dense_codes(cells, "a"), ["pair", "a"], spread_by=["b"])
    coded = salted_join(coded, _dense_codes(cells, "b"), ["pair", "b"], spread_by=["a"])

    dec = "decimal(38,0)"
    w = F.col("w").cast(dec)

    def half_pairs(c):
        return F.sum(c.cast(dec) * (c.cast(dec) - F.lit(1)) / F.lit(2)).cast(dec)

    totals = cells.groupBy("pair").agg(F.sum(w).alias("n"), half_pairs(F.col("w")).alias("txy"))
    tx = cells.groupBy("pair", "a").agg(F.sum("w").alias("t")).groupBy("pair").agg(half_pairs(F.col("t")).alias("tx"))
    ty = cells.groupBy("pair", "b").agg(F.sum("w").alias("t")).groupBy("pair").agg(half_pairs(F.col("t")).alias("ty"))

    # bit widths per pair: one row per feature pair, a bounded table
    widths = {r["pair"]: (max(1, int(r["ma"]).bit_length()), max(1, int(r["mb"]).bit_length()))
              for r in coded.groupBy("pair").agg(F.max("a_code").alias("ma"), F.max("b_code").alias("mb")).collect()}
    off_diagonal = [i for i, (a, b) in enumerate(pairs) if a != b and i in widths]
    if off_diagonal:
        bits_a = F.element_at(F.create_map(*[x for i in off_diagonal for x in (F.lit(i), F.lit(widths[i][0]))]),
                              F.col("pair"))
        bits_b = F.element_at(F.create_map(*[x for i in off_diagonal for x in (F.lit(i), F.lit(widths[i][1]))]),
                              F.col("pair"))
        levels = (coded.where(F.col("pair").isin(off_diagonal))
                  .select("pair", "a_code", "b_code", "w", bits_b.alias("bb"),
                          F.explode(F.sequence(F.lit(0), bits_a * bits_b - 1)).alias("_lvl"))
                  .select("pair", "a_code", "b_code", "w",
                          (F.col("_lvl") / F.col("bb")).cast("int").alias("lx"),
                          F.pmod(F.col("_lvl"), F.col("bb")).alias("ly")))
        split = (levels.select("pair", "lx", "ly", "w",
                               F.expr("shiftright(a_code, lx + 1)").alias("gx"),
                               F.expr("shiftright(b_code, ly + 1)").alias("gy"),
                               F.expr("shiftright(a_code, lx) & 1").alias("bx"),
                               F.expr("shiftright(b_code, ly) & 1").alias("by"))
                 .where(F.col("bx") != F.col("by")))
        cross = split.groupBy("pair", "lx", "ly", "gx", "gy").agg(
            F.sum(F.when(F.col("bx") == 0, F.col("w")).otherwise(F.lit(0))).cast(dec).alias("c01"),
            F.sum(F.when(F.col("bx") == 1, F.col("w")).otherwise(F.lit(0))).cast(dec).alias("c10"))
        disc = cross.groupBy("pair").agg(F.sum(F.col("c01") * F.col("c10")).cast(dec).alias("d"))
    else:
        disc = spark.createDataFrame([], f"pair int, d {dec}")

    n = F.col("n")
    p = (n * (n - F.lit(1)) / F.lit(2)).cast(dec)
    d = F.coalesce(F.col("d"), F.lit(0).cast(dec))
    conc = p - F.col("tx") - F.col("ty") + F.col("txy") - d
    denom = (p - F.col("tx")).cast("double") * (p - F.col("ty")).cast("double")
    stats = (totals.join(tx, "pair").join(ty, "pair").join(disc, "pair", "left")
             .select("pair", F.col("n").cast("bigint").alias("n"),
                     F.when(denom > 0, (conc - d).cast("double") / F.sqrt(denom)).alias("tau_b")))
    got = {r["pair"]: (r["tau_b"], r["n"]) for r in stats.collect()}
    out = []
    for i, (a, b) in enumerate(pairs):
        tau, cnt = got.get(i, (None, 0))
        out.append((a, b, tau, cnt))
        if a != b:
            out.append((b, a, tau, cnt))
    return spark.createDataFrame(out, "f1 string, f2 string, tau_b double, n bigint")
