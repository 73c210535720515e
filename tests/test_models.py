import math
import os

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from scoreloom.operators import models as M
from scoreloom.operators.evaluation import auc_exact
from scoreloom.plans import models as P


@pytest.fixture(scope="module")
def small_labelled(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(160):
        x = rng.normal(size=3)
        y = float(x[0] + 0.5 * x[1] + rng.normal(scale=0.8) > 0)
        # repeated feature values so that trees and AUC see ties
        rows.append((i, y, float(round(x[0], 1)), float(round(x[1], 1)), float(x[2])))
    df = spark.createDataFrame(rows, "id long, label double, a double, b double, c double")
    return M.assemble(df, ["a", "b", "c"]).cache()


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_margins_by_round_reproduce_model_and_auc(spark, small_labelled):
    model = GBTClassifier(labelCol="label", maxIter=6, maxDepth=3, seed=3).fit(small_labelled)
    margins = M.margin_by_round(model, small_labelled, "id").toPandas()
    raw = {r["id"]: r["m"] for r in model.transform(small_labelled)
           .select("id", vector_to_array("rawPrediction")[1].alias("m")).collect()}
    last = margins[margins["round"] == 6]
    assert len(last) == 160
    assert all(math.isclose(m, raw[i], rel_tol=1e-9, abs_tol=1e-12) for i, m in zip(last["id"], last["margin"]))
    aucs = M.auc_by_round(model, small_labelled, "id")
    for k in range(1, 7):
        part = margins[margins["round"] == k]
        assert math.isclose(aucs[k - 1], brute_auc(list(part["margin"]), list(part["label"])), rel_tol=1e-12)
    assert M.auc_by_round(model, small_labelled, "id", range_rows=20) == aucs


def test_grouped_auc_matches_single(spark):
    rows = [(g, float(s), y) for g in range(3) for s, y in zip([1, 1, 2, 3, 3, 3, 5], [0, 1, 0, 1, 1, 0, 1])]
    rows.append((3, 1.0, 1))  # a group with one class only
    df = spark.createDataFrame(rows, "g int, s double, y int")
    grouped = {r["g"]: r["auc"] for r in auc_exact(df, "s", "y", by=["g"]).collect()}
    single = auc_exact(df.where("g = 0"), "s", "y").first()["auc"]
    assert grouped[0] == grouped[1] == grouped[2] == single
    assert math.isclose(single, brute_auc([1, 1, 2, 3, 3, 3, 5], [0, 1, 0, 1, 1, 0, 1]))
    assert grouped[3] is None


def test_path_contributions_add_up_to_margin(spark, small_labelled):
    model = GBTClassifier(labelCol="label", maxIter=4, maxDepth=3, seed=5, leafCol="leaf").fit(small_labelled)
    rows, base = M.tree_path_table(model)
    contrib = {}
    for t, leaf, f, c in rows:
        contrib[(t, leaf)] = contrib.get((t, leaf), 0.0) + c
    for r in model.transform(small_labelled).select(vector_to_array("leaf").alias("leaf"),
                                                    vector_to_array("rawPrediction")[1].alias("m")).collect():
        total = base + sum(contrib[(t, int(leaf))] for t, leaf in enumerate(r["leaf"]))
        assert math.isclose(total, r["m"], rel_tol=1e-9, abs_tol=1e-9)


def test_random_fourier_matches_numpy(spark):
    df = spark.createDataFrame([(1, 0.5, -1.0), (2, 0.0, 0.0), (3, 2.0, 1.5)], "id long, a double, b double")
    out = {r["id"]: r["z"] for r in M.random_fourier(df, ["a", "b"], 16, 0.5, seed=3)
           .select("id", vector_to_array("rff").alias("z")).collect()}
    rng = np.random.default_rng(3)
    w = rng.normal(0.0, math.sqrt(1.0), size=(2, 16))
    b = rng.uniform(0, 2 * math.pi, size=16)
    for i, x in [(1, [0.5, -1.0]), (2, [0.0, 0.0]), (3, [2.0, 1.5])]:
        assert np.allclose(out[i], np.cos(np.array(x) @ w + b) * math.sqrt(2 / 16))


def test_best_rounds_patience():
    assert M.best_rounds([3, 2, 2.5, 1, 4, 4, 4, 0], patience=3) == 4
    assert M.best_rounds([1, 1, 1], patience=1) == 1


def test_scorecard_scores_fall_with_probability_and_valid_auc(spark, data_root):
    import os

    from scoreloom.plans import models as P
    scored = P.scorecard_lr_train_score(spark, os.path.join(data_root, "sf0.01")).cache()
    rows = scored.where("score IS NOT NULL").orderBy("p").select("p", "score").collect()
    assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    labelled = scored.join(spark.read.parquet(os.path.join(data_root, "sf0.01", "applications.parquet"))
                           .select("app_id", "creditability"), "app_id")
    valid = auc_exact(labelled.where("sample_set = 'valid'"), "p", "creditability").first()["auc"]
    assert valid >= 0.6
    assert scored.count() == scored.select("app_id").distinct().count()


def test_pca_components_match_numpy(spark, data_root):
    import os

    import pandas as pd

    from scoreloom.plans import models as P
    from scoreloom.plans import scorecard as S
    base = os.path.join(data_root, "sf0.001")
    got = P.pca_variance(spark, base).toPandas().sort_values("app_id")
    apps = pd.read_parquet(os.path.join(base, "applications.parquet")).sort_values("app_id")
    x = apps[S.NUMERIC].astype(float)
    x = x.fillna(x.mean()).to_numpy()
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    k = int(np.searchsorted(np.cumsum(vals) / vals.sum(), 0.9 - 1e-12) + 1)
    comps = np.vstack(got["components"].to_numpy())
    assert comps.shape == (len(apps), k)
    for j in range(k):
        want = xc @ vecs[:, j]
        assert np.allclose(np.abs(comps[:, j]), np.abs(want), rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("sampled", [1.0, 0.8])
def test_doubling_early_stop_equals_one_long_fit(spark, small_labelled, sampled):
    train = small_labelled.where("id % 3 <> 0")
    valid = small_labelled.where("id % 3 = 0")
    params = dict(stepSize=0.3, maxDepth=2, seed=1, subsamplingRate=sampled)
    _, rounds, aucs = M.early_stopped_gbt(train, valid, 60, 5, "id", first_fit=4, **params)
    full = M.gbt(maxIter=60, **params).fit(train)
    full_aucs = M.auc_by_round(full, valid, "id")
    assert rounds == M.best_rounds([-a for a in full_aucs], 5)
    assert aucs == full_aucs[:len(aucs)]
    assert M.evaluate_param_maps(train, valid, [params], 60, 5, "id") == [(rounds, aucs[rounds - 1])]


def test_early_stopped_trees_are_those_of_a_fit_of_as_many_rounds(spark, small_labelled):
    train, valid = small_labelled.where("id % 3 <> 0"), small_labelled.where("id % 3 = 0")
    params = dict(stepSize=0.3, maxDepth=2, seed=1)
    fits = []

    class Counted(M.GBTClassifier):
        def fit(self, *args):
            fits.append(self.getMaxIter())
            return super().fit(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(M, "GBTClassifier", Counted)
        model, rounds, _ = M.early_stopped_gbt(train, valid, 60, 5, "id", first_fit=8, **params)
    assert fits == [8 << i for i in range(len(fits))]  # the last fit is cut, not repeated
    direct = M.gbt(maxIter=rounds, **params).fit(train)
    assert rounds < fits[-1] and model.toDebugString.split("\n")[1:] == direct.toDebugString.split("\n")[1:]
    assert list(model.treeWeights) == list(direct.treeWeights)
    scores = [m.transform(valid).orderBy("id").select("prediction", "probability").collect() for m in (model, direct)]
    assert scores[0] == scores[1]


def test_saved_leaf_encoder_covers_new_orders(spark, data_root):
    rows = P.leaf_encoder_apply(spark, os.path.join(data_root, "sf0.01"), trees=8).collect()
    fitted = [r.leaves for r in rows if not r.is_new]
    assert len(fitted) == int(0.8 * len(rows))
    assert all(len(r.leaves) == 8 and r.leaves == sorted(r.leaves) for r in rows)
    numbers = {n for leaves in fitted for n in leaves}
    assert numbers == set(range(1, max(numbers) + 1))
    places = {(n, i) for r in rows for i, n in enumerate(r.leaves)}
    assert len(places) == len(numbers)


def test_saved_clusters_assign_the_nearest_centre(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    inputs = {r.order_no: [0.0 if v is None or v != v else v for v in r[1:]] for r in spark.read.parquet(
        f"{base}/order_features.parquet").select("order_no", *P.CLUSTER_INPUTS).collect()}
    rows = P.cluster_model_apply(spark, base).collect()
    centres, members = {}, {}
    for r in rows:
        centre = np.array(inputs[r.order_no]) - np.array([r[f"{c}_distance"] for c in P.CLUSTER_INPUTS])
        assert np.allclose(centres.setdefault(r.group, centre), centre)
        if not r.is_new:
            members.setdefault(r.group, []).append(inputs[r.order_no])
    assert len(centres) == 5
    spread = np.std(list(inputs.values()), axis=0)
    for group, centre in centres.items():
        assert (abs(np.mean(members[group], axis=0) - centre) <= 0.01 * spread).all()
    for r in rows:
        gaps = {g: ((np.array(inputs[r.order_no]) - c) ** 2).sum() for g, c in centres.items()}
        assert gaps[r.group] <= min(gaps.values()) * (1 + 1e-9) + 1e-9


def test_landmark_embedding_uses_all_dimensions(spark, data_root):
    rows = np.array([r.coordinates for r in P.landmark_project(spark, os.path.join(data_root, "sf0.01")).collect()])
    assert rows.shape[1] == 10 and (rows.std(axis=0) > 1e-6).all()


def test_selectors_find_the_informative_feature(spark):
    # Made-up rows: the label depends on feature a only.
    rng = np.random.default_rng(6)
    values = rng.normal(size=(400, 3))
    rows = [(*map(float, v), float(v[0] + 0.5 * e > 0)) for v, e in zip(values, rng.normal(size=400))]
    train = spark.createDataFrame(rows, "a double, b double, c double, label double").cache()
    selected, history = M.stepwise_aic(train, ["a", "b", "c"])
    assert history[0][1:3] == ("add", "a") and "a" in selected
    assert [f for f, _, keep in M.tree_importance_selection(train, ["a", "b", "c"]) if keep] == ["a"]


def test_stepwise_candidates_share_their_passes(spark, monkeypatch):
    passes = []
    sums = M._logistic_sums
    monkeypatch.setattr(M, "_logistic_sums", lambda data, models: passes.append(len(models)) or sums(data, models))
    # Made-up rows: the label depends on a and b; d repeats a.
    rng = np.random.default_rng(8)
    values = rng.normal(size=(600, 3))
    rows = [(*map(float, v), float(v[0]), float(v[0] - v[1] + e > 0)) for v, e in zip(values, rng.logistic(size=600))]
    train = spark.createDataFrame(rows, "a double, b double, c double, d double, label double").cache()
    selected, history = M.stepwise_aic(train, ["a", "b", "c", "d"])
    chosen = []
    for _, action, feature, aic in history:
        chosen = [*chosen, feature] if action == "add" else [f for f in chosen if f != feature]
        exact = GeneralizedLinearRegression(family="binomial", labelCol="label").fit(M.assemble(train, chosen)).summary.aic
        assert math.isclose(aic, exact, rel_tol=1e-7)
    assert chosen == selected and {"a", "b"} <= {*selected, "a" if "d" in selected else "b"} and max(passes) == 4
    assert len(passes) <= 8 * (len(history) + 2)


def test_metrics_score_each_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(x):
        scored.add(1)
        return x / 100

    rows = spark.range(100).select(F.when(F.col("id") < 60, "train").otherwise("valid").alias("sample_set"),
                                   (F.col("id") % 3 == 0).cast("double").alias("label"), score("id").alias("p"))
    found = M.metrics_by_set(rows.withColumn("prediction", (F.col("p") > 0.5).cast("double")))
    assert [(name, n) for name, n, _, _ in found] == [("train", 60), ("valid", 40)]
    ids = np.arange(100)
    for (_, _, auc, accuracy), part in zip(found, (ids < 60, ids >= 60)):
        good, bad = ids[part & (ids % 3 == 0)], ids[part & (ids % 3 > 0)]
        assert math.isclose(auc, (good[:, None] > bad[None]).mean())
        assert math.isclose(accuracy, ((ids > 50) == (ids % 3 == 0))[part].mean())
    assert scored.value == 100


@pytest.mark.parametrize("job", [P.svm_linear, P.tree_classifier, P.gbt_classifier, P.forest_classifier, P.boost_light,
                                 P.mlp_classifier])
def test_classifiers_rank_unseen_applications(spark, data_root, job):
    # The out-of-time set is left out: on 276 rows an AUC is off by several hundredths by chance.
    auc = {r.sample_set: r.auc for r in job(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert auc["train"] > 0.6 and auc["valid"] > 0.58


def test_reloaded_model_scores_the_same(spark, data_root):
    rows = P.model_save_load(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(r.same for r in rows)


def test_linear_selectors_drop_a_feature_of_pure_noise(spark):
    # Made-up rows: the label depends on features a and b, not on c.
    rng = np.random.default_rng(8)
    values = rng.normal(size=(500, 3))
    rows = [(*map(float, v), float(v[0] - v[1] + 0.5 * e > 0)) for v, e in zip(values, rng.normal(size=500))]
    train = spark.createDataFrame(rows, "a double, b double, c double, label double").cache()
    assert [f for f, _, keep in M.recursive_elimination(train, ["a", "b", "c"], 2) if keep] == ["a", "b"]
    assert [f for f, _, keep in M.l1_selection(train, ["a", "b", "c"], 0.05) if keep] == ["a", "b"]


def test_cross_validated_rounds_have_the_best_mean_auc(spark, small_labelled):
    data = small_labelled.selectExpr("*", "id % 2 as fold").cache()
    params = dict(stepSize=0.3, maxDepth=2, seed=1)
    rounds, means = M.cv_rounds(data, 2, 12, 4, "id", first_fit=4, **params)
    aucs = [M.auc_by_round(M.gbt(maxIter=12, **params).fit(data.where(f"fold <> {k}")), data.where(f"fold = {k}"), "id")
            for k in range(2)]
    want = np.mean(aucs, axis=0)
    assert np.allclose(means, want[:len(means)])
    assert rounds == M.best_rounds(list(-want), 4)
