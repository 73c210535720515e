import math
import os

import numpy as np
import pandas as pd
import pytest

from oracle import duck, rows_equal
from scoreloom.plans import scorecard as S

WITH_SQL = [n for n in ["scorecard_head", "sample_set_split", "missrate_by_month", "impute_mean", "scale_minmax",
                        "scale_standard", "bin_quantile", "bin_step_labels", "bin_summary", "iv_table",
                        "credit_amount_rule", "crosstab_margins", "iv_all_features", "woe_encode", "target_encode",
                        "psi_features", "badrate_by_month", "badrate_rank_variation", "feature_evaluation",
                        "label_encode", "ordinal_encode_seen", "one_hot_named", "one_hot_matrix", "corr_pearson",
                        "corr_spearman", "corr_kendall", "chi2_select_k", "feature_time_correlation", "p_to_score", "auc_exact",
                        "accuracy_by_set"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    rows_equal(getattr(S, name)(spark, base), duck(base), getattr(S, name.upper() + "_SQL"))


def test_split_share_and_stability(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    sets = S.sample_sets(S.load_applications(spark, base))
    counts = {r.sample_set: r["count"] for r in sets.groupBy("sample_set").count().collect()}
    share = counts["train"] / (counts["train"] + counts["valid"])
    assert abs(share - 0.70) <= 0.01
    again = S.sample_sets(S.load_applications(spark, base).repartition(13))
    assert sets.exceptAll(again).count() == 0


def test_pearson_pvalue_known_answer(spark):
    # Small made-up sample; r and p checked against the closed form.
    x = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    y = [2.1, 2.0, 3.9, 3.5, 6.1, 5.0, 8.2, 7.0]
    df = spark.createDataFrame(list(zip(x, y)), "a double, b double")
    from scoreloom.operators.correlation import pearson_with_pvalue
    row = pearson_with_pvalue(df, "a", "b").first()
    r = float(np.corrcoef(x, y)[0, 1])
    assert math.isclose(row.r, r, rel_tol=1e-9)
    # two-sided Student-t tail by direct numerical integration of the density (6 degrees of freedom)
    t = r * math.sqrt(6 / (1 - r * r))
    grid = np.linspace(abs(t), 2000.0, 4_000_001)
    density = math.gamma(3.5) / (math.sqrt(6 * math.pi) * math.gamma(3.0)) * (1 + grid * grid / 6) ** -3.5
    assert row.n == 8 and math.isclose(row.p, 2 * np.trapezoid(density, grid), rel_tol=1e-6)


def test_vif_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=200)
    b = a * 0.8 + rng.normal(size=200) * 0.3
    c = rng.normal(size=200)
    df = spark.createDataFrame([(float(i), float(j), float(k)) for i, j, k in zip(a, b, c)], "a double, b double, c double")
    from scoreloom.operators.correlation import gram_vif
    got = {r.feature: r.vif for r in gram_vif(df, ["a", "b", "c"]).collect()}
    X = np.column_stack([b, c])
    coef, *_ = np.linalg.lstsq(X, a, rcond=None)
    r2 = 1 - ((a - X @ coef) ** 2).sum() / (a ** 2).sum()
    assert math.isclose(got["a"], 1 / (1 - r2), rel_tol=1e-6)


def test_profile_columns_shape(spark, data_root):
    prof = S.profile_columns(spark, os.path.join(data_root, "odd"))
    rows = {r.column: r for r in prof.collect()}
    assert set(rows) == set(spark.read.parquet(os.path.join(data_root, "odd", "applications.parquet")).columns)
    assert rows["purpose"].mean is None and len(rows["purpose"].top5) == 5
    assert rows["credit_amount"].top5 is None and rows["credit_amount"].p50 is not None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_pandas(spark, data_root, scale):
    apps = pd.read_parquet(os.path.join(data_root, scale, "applications.parquet"))
    rows = {r.column: r for r in S.profile_columns(spark, os.path.join(data_root, scale)).collect()}
    for name in apps:
        r, values = rows[name], apps[name].dropna()
        assert (r.size, r.unique) == (len(apps), values.nunique()) and r.missing == pytest.approx(apps[name].isna().mean())
        if pd.api.types.is_numeric_dtype(values):
            want = [values.mean(), values.std(), values.min(), *values.quantile([0.01, 0.1, 0.5, 0.75, 0.9, 0.99]), values.max()]
            assert [r.mean, r.std, r.min, r.p1, r.p10, r.p50, r.p75, r.p90, r.p99, r.max] == pytest.approx(want)
            assert r.top5 is None and r.bottom5 is None
        else:
            counts = values.value_counts()
            level = lambda v: f"{v}:{counts[v] / len(apps):.6f}"
            assert r.top5 == [level(v) for v in sorted(counts.index, key=lambda v: (-counts[v], v))[:5]]
            assert r.bottom5 == [level(v) for v in sorted(counts.index, key=lambda v: (counts[v], v))[:5]]
            assert r.mean is None and r.p50 is None


def test_p_to_score_law(spark):
    from scoreloom.operators.evaluation import p_to_score
    df = spark.createDataFrame([(1 / 16,), (0.0,), (1.0,), (0.5,)], "p double")
    got = [r.s for r in df.select(p_to_score("p").alias("s")).collect()]
    assert got[0] == 600.0 and got[1] is None and got[2] is None and got[3] < 600.0


def test_exact_percentiles_match_numpy(spark):
    from scoreloom.operators.quantiles import exact_percentiles
    rng = np.random.default_rng(3)
    # made-up values: one key with most rows and many ties, small keys, a single value, NULLs
    rows = [("hot", float(v)) for v in rng.integers(0, 50, size=3000)]
    rows += [("small", float(v)) for v in rng.normal(size=7)] + [("one", 4.5), ("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.01, 1 / 6, 0.5, 0.75, 0.99]
    got = {r["k"]: r["values"] for r in exact_percentiles(df, ["k"], "v", probs).collect()}
    assert "none" not in got
    for k in ("hot", "small", "one"):
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        assert np.allclose(got[k], np.quantile(vals, probs), rtol=1e-12, atol=1e-12)
    whole = exact_percentiles(df, [], "v", probs).first()["values"]
    assert np.allclose(whole, np.quantile(np.array([v for _, v in rows if v is not None]), probs))


def test_stability_and_information_of_one_sided_tables(spark):
    from scoreloom.operators import binning as B
    rows = spark.createDataFrame([("f", i % 3, True, 0) for i in range(9)], "feature string, bin int, is_base boolean, y int")
    assert [r.psi for r in B.psi(rows).collect()] == [0.0]
    assert [r.iv for r in B.information_value(rows.withColumnRenamed("bin", "level")).collect()] == [0.0]


def test_one_hot_lists_features_without_levels(spark):
    from scoreloom.operators import encoders as E
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", None), (3, "a", "new"), (1, "b", None), (2, "b", "late")],
                                 "app_id long, feature string, level string")
    levels = E.train_levels(rows.where("app_id = 1"), ["a", "b"])
    ones = {(r.app_id, r.indicator) for r in E.one_hot_named(rows, levels, "app_id").collect() if r.value}
    assert ones == {(1, "a_x"), (2, "a_nan"), (3, "a_-1"), (1, "b_nan"), (2, "b_-1")}
