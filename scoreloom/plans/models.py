"""Model jobs on the scorecard and order-feature tables.

The scorecard feature table is the WOE code of every feature (fitted on the
train set), standardised with train means and population deviations: the
input of the logistic scorecard and the linear classifiers. Tree ensembles,
the dense network and the feature-selection jobs take the numeric design instead
(numbers imputed, categorical levels coded), as trees need no encoding fitted
on the label. Jobs return either scored rows or one row of metrics per
sample set.
"""

from __future__ import annotations

import itertools
import json

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassificationModel, GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import binning as B
from ..operators import encoders as E
from ..operators import models as M
from ..operators import scalers as SC
from ..operators.cards import attach_values
from ..operators.evaluation import p_to_score
from ..operators.positional import positional_sets
from ..operators.projection import discriminant_direction, exact_knn, landmark_mds
from ..session import cut_lineage, new_output_dir
from ..sources.tables import nan_to_null, read_table
from . import scorecard as S

SEED = 88
METRICS_SCHEMA = "model string, sample_set string, rows bigint, auc double, accuracy double"


def woe_wide(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """(app_id, sample_set, label, f...) with WOE codes fitted on train; optionally writes the level table."""
    apps = S.with_sets(S.load_applications(spark, base_dir))
    feats = [f for f in S.features_of(apps) if f != "sample_set"]
    table = B.woe_fit(S.level_long(apps.where("sample_set = 'train'"), feats), S.LABEL)
    if out_dir:
        table.write.mode("overwrite").parquet(out_dir + "/woe_table")
        table = spark.read.parquet(out_dir + "/woe_table")
    else:
        table = cut_lineage(table)
    coded = _in_row(apps, table, feats, "woe", 0.0)
    return coded.select(S.ID, "sample_set", F.col(S.LABEL).cast("double").alias("label"), *feats), feats


# Stands for a missing value among the texts of a feature.
MISSING = "\0"


def _in_row(apps: DataFrame, table: DataFrame, features: list[str], value: str, default: float) -> DataFrame:
    """``apps`` with each of ``features`` replaced by the ``value`` of its level in ``table`` (feature, level, value)."""
    text = lambda f: F.coalesce(F.col(f).cast("string"), F.lit(MISSING))
    levels = table.select("feature", text("level").alias("level"), F.col(value).cast("double").alias(value))
    coded = attach_values(apps.withColumns({f: text(f) for f in features}), levels, features, value,
                          dict.fromkeys(features, default), S.ID)
    return coded.drop(*features).withColumnsRenamed({f"{f}_{value}": f for f in features})


def scorecard_features(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """WOE codes standardised with train statistics, assembled into ``features`` (cached)."""
    wide, feats = woe_wide(spark, base_dir, out_dir)
    stats = SC.fit_stats(wide.where("sample_set = 'train'"), feats)
    if out_dir:
        spark.createDataFrame([(f, json.dumps(v)) for f, v in stats.items()], "feature string, stats string") \
            .write.mode("overwrite").parquet(out_dir + "/scaler")
    data = SC.scale_standard(wide, S.ID, feats, stats, keep=["sample_set", "label"])
    return M.assemble(data, feats).cache(), feats


def numeric_design(spark: SparkSession, base_dir: str):
    """(app_id, sample_set, label, features) for tree models and networks, nothing fitted on the label.

    Numeric features are imputed with train means; each categorical level is
    coded by its position among the train levels in sorted order (missing -1,
    unseen -2), looked up in the fitted level table.
    """
    apps = S.with_sets(S.load_applications(spark, base_dir))
    train = apps.where("sample_set = 'train'")
    stats = SC.fit_stats(train, S.NUMERIC)
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(stats[f]["mean"])).alias(f) for f in S.NUMERIC]
    table = cut_lineage(E.level_codes_sorted(S.level_long(train, S.CATEGORICAL).where(F.col("level").isNotNull())))
    missing = spark.createDataFrame([(f, None, -1.0) for f in S.CATEGORICAL], "feature string, level string, code double")
    coded = _in_row(apps, table.select("feature", "level", F.col("code").cast("double")).unionByName(missing),
                    S.CATEGORICAL, "code", -2.0)
    feats = S.NUMERIC + S.CATEGORICAL
    data = coded.select(S.ID, "sample_set", F.col(S.LABEL).cast("double").alias("label"), *cols, *S.CATEGORICAL)
    return M.assemble(data, feats).cache(), feats


def numeric_scaled(spark: SparkSession, base_dir: str):
    """``numeric_design`` standardised with train means and population deviations."""
    data, feats = numeric_design(spark, base_dir)
    stats = SC.fit_stats(data.where("sample_set = 'train'"), feats)
    scaled = SC.scale_standard(data, S.ID, feats, stats, keep=["sample_set", "label"])
    return M.assemble(scaled, feats).cache(), feats


def _metrics(spark, name: str, scored: DataFrame, prediction: str | None = "prediction") -> DataFrame:
    rows = [(name, *r) for r in M.metrics_by_set(scored, prediction=prediction)]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def _split(data: DataFrame):
    return data.where("sample_set = 'train'"), data.where("sample_set = 'valid'")


def scorecard_lr_train_score(spark, base_dir):
    """WOE + standardise + L2 logistic regression on train; p and points for every application.

    The encoder table, scaler statistics, model and per-set AUC are written
    under the run's output folder.
    """
    out = new_output_dir(spark, "scorecard_lr_train_score")
    data, _ = scorecard_features(spark, base_dir, out)
    train = data.where("sample_set = 'train'")
    model = M.l2_logistic(train.count(), 1.0).fit(train)
    model.write().overwrite().save(out + "/model")
    scored = model.transform(data).withColumn("p", M.positive_probability())
    _metrics(spark, "logistic", scored).write.mode("overwrite").parquet(out + "/auc")
    return scored.select(S.ID, "sample_set", "p", p_to_score("p").alias("score"))


def model_save_load(spark, base_dir):
    """Fit the scorecard model, save it, load it back and score again: p before and after."""
    out = new_output_dir(spark, "model_save_load")
    data, _ = scorecard_features(spark, base_dir)
    train = data.where("sample_set = 'train'")
    pipe = Pipeline(stages=[M.l2_logistic(train.count(), 1.0)]).fit(train)
    pipe.write().overwrite().save(out + "/pipeline")
    loaded = PipelineModel.load(out + "/pipeline")
    before = pipe.transform(data).select(S.ID, M.positive_probability().alias("p"))
    after = loaded.transform(data).select(S.ID, M.positive_probability().alias("p_reloaded"))
    return before.join(after, S.ID).withColumn("same", F.abs(F.col("p") - F.col("p_reloaded")) <= 1e-12)


def svm_linear(spark, base_dir):
    """Linear hinge-loss classifier (C = 0.2) on standardised WOE features; accuracy per set."""
    data, _ = scorecard_features(spark, base_dir)
    train = data.where("sample_set = 'train'")
    model = M.linear_svc(train.count(), 0.2).fit(train)
    scored = model.transform(data).withColumn("p", vector_to_array("rawPrediction")[1])
    return _metrics(spark, "linear_svc", scored)


def svm_rbf_approx(spark, base_dir, dims: int = 100):
    """RBF classifier by random Fourier features + linear SVC, probabilities by a fitted sigmoid."""
    data, feats = scorecard_features(spark, base_dir)
    gamma = 1.0 / len(feats)  # inputs are standardised, so 1 / (n_features * variance)
    z = M.random_fourier(data, feats, dims, gamma, seed=SEED).drop("features").withColumnRenamed("rff", "features")
    train = z.where("sample_set = 'train'").cache()
    svc = M.linear_svc(train.count(), 0.2).fit(train)
    margin = svc.transform(z).withColumn("m", vector_to_array("rawPrediction")[1]).drop("rawPrediction")
    platt_in = M.assemble(margin.drop("features", "prediction"), ["m"], "mfeat")
    platt = LogisticRegression(featuresCol="mfeat", labelCol="label", predictionCol="platt_pred",
                               probabilityCol="platt_prob", rawPredictionCol="platt_raw").fit(
        platt_in.where("sample_set = 'train'"))
    scored = platt.transform(platt_in).withColumn("p", vector_to_array("platt_prob")[1])
    return _metrics(spark, "rbf_fourier_svc", scored, prediction="platt_pred")


def _tree_job(spark, base_dir, name, estimator):
    data, _ = numeric_design(spark, base_dir)
    model = estimator.fit(data.where("sample_set = 'train'"))
    scored = model.transform(data).withColumn("p", M.positive_probability())
    return _metrics(spark, name, scored)


def tree_classifier(spark, base_dir):
    """Gini decision tree, depth 8, min leaf 15; AUC per set."""
    return _tree_job(spark, base_dir, "decision_tree", DecisionTreeClassifier(
        labelCol="label", impurity="gini", maxDepth=8, minInstancesPerNode=15, seed=SEED))


def forest_classifier(spark, base_dir):
    """Random forest, 200 trees, depth 6, min leaf 15, bootstrap; AUC per set."""
    return _tree_job(spark, base_dir, "random_forest", RandomForestClassifier(
        labelCol="label", numTrees=200, maxDepth=6, minInstancesPerNode=15, bootstrap=True, seed=SEED))


def gbt_classifier(spark, base_dir):
    """Boosted trees: 100 rounds, rate 0.1, subsample 0.9, depth 4, min leaf 20; AUC per set."""
    return _tree_job(spark, base_dir, "gbt", GBTClassifier(
        labelCol="label", maxIter=100, stepSize=0.1, subsamplingRate=0.9, maxDepth=4, minInstancesPerNode=20,
        seed=SEED))


# Baseline boosting parameters: rate 0.1, depth 4, minimum split gain 0.01, no row sampling.
BOOST_PARAMS = dict(stepSize=0.1, maxDepth=4, minInfoGain=0.01, minInstancesPerNode=1, subsamplingRate=1.0, seed=1)


def boost_early_stop(spark, base_dir, max_rounds: int = 10000, patience: int = 30):
    """Boosted trees stopped when the validation AUC has not improved for 30 rounds; AUC per set."""
    data, _ = numeric_design(spark, base_dir)
    train, valid = _split(data)
    model, rounds, _ = M.early_stopped_gbt(train, valid, max_rounds, patience, S.ID, **BOOST_PARAMS)
    scored = model.transform(data).withColumn("p", M.positive_probability())
    return _metrics(spark, f"gbt_{rounds}_rounds", scored)


def boost_light(spark, base_dir, max_rounds: int = 1000, patience: int = 30):
    """Shallow boosted trees (depth 3, rate 0.1, min leaf 20, up to 1000 rounds) stopped after 30 rounds
    without validation AUC gain; AUC per set."""
    data, _ = numeric_design(spark, base_dir)
    train, valid = _split(data)
    model, rounds, _ = M.early_stopped_gbt(train, valid, max_rounds, patience, S.ID, stepSize=0.1, maxDepth=3,
                                           minInstancesPerNode=20, subsamplingRate=1.0, seed=1)
    scored = model.transform(data).withColumn("p", M.positive_probability())
    return _metrics(spark, f"gbt_depth3_{rounds}_rounds", scored)


def cv_tree_count(spark, base_dir, folds: int = 3, max_rounds: int = 10000, patience: int = 30):
    """Boosting rounds chosen by 3-fold cross-validation on the train set: the round with the best
    mean held-out AUC, the scan stopping after 30 rounds without a gain."""
    data, _ = numeric_design(spark, base_dir)
    train = data.where("sample_set = 'train'").withColumn("fold", F.pmod(F.xxhash64(S.ID), F.lit(folds)))
    rounds, aucs = M.cv_rounds(train, folds, max_rounds, patience, S.ID, **BOOST_PARAMS)
    return spark.createDataFrame([(rounds, float(aucs[rounds - 1]), len(aucs))],
                                 "rounds int, cv_auc double, rounds_evaluated int")


# Boosting grid: 2 x 2 x 2 x 2 x 2 x 1 = 32 combinations.
GRID = {"stepSize": [0.1, 0.15], "minInfoGain": [0.01, 0.0], "maxDepth": [4, 3],
        "minInstancesPerNode": [1, 2], "subsamplingRate": [0.95, 1.0], "featureSubsetStrategy": ["all"]}


def _tuning_report(spark, base_dir, maps: list[dict], max_rounds: int, patience: int) -> DataFrame:
    """One row per parameter map with its early-stopped rounds and validation AUC; the best marked."""
    data, _ = numeric_design(spark, base_dir)
    data.count()  # fill the cache before the concurrent fits read it
    results = M.evaluate_param_maps(*_split(data), maps, max_rounds, patience, S.ID)
    best = int(np.nanargmax([auc if auc is not None else float("nan") for _, auc in results]))
    rows = [(i, json.dumps(params, sort_keys=True), *result, i == best)
            for i, (params, result) in enumerate(zip(maps, results))]
    return spark.createDataFrame(rows, "trial int, params string, rounds int, valid_auc double, best boolean")


def tune_grid(spark, base_dir, max_rounds: int = 10000, patience: int = 30):
    """Every grid combination fitted on train until 30 rounds bring no gain in validation AUC; the best marked."""
    maps = [dict(zip(GRID, values), seed=1) for values in itertools.product(*GRID.values())]
    return _tuning_report(spark, base_dir, maps, max_rounds, patience)


# Search ranges of the random search.
RANDOM_SPACE = {"stepSize": (0.05, 0.2), "minInfoGain": (0.005, 0.05), "maxDepth": (3, 5),
                "minInstancesPerNode": (0, 3), "subsamplingRate": (0.9, 1.0), "featureSubsetStrategy": (0.9, 1.0)}


def tune_random(spark, base_dir, trials: int = 13, max_rounds: int = 10000, patience: int = 30, seed: int = 1):
    """Seeded random search over the boosting ranges (13 trials), fits stopped as in the grid search."""
    maps = []
    for params in M.random_param_maps(RANDOM_SPACE, trials, seed):
        params["maxDepth"] = int(params["maxDepth"])
        params["minInstancesPerNode"] = max(1, int(params["minInstancesPerNode"]))
        params["featureSubsetStrategy"] = f"{params['featureSubsetStrategy']:.4f}"
        maps.append(dict(params, seed=1))
    return _tuning_report(spark, base_dir, maps, max_rounds, patience)


def validation_curve(spark, base_dir, folds: int = 5, parallelism: int = 8):
    """Train and validation accuracy (mean, population std over 5 folds) for 5 regularisation values.

    The 25 (value, fold) fits are independent Spark jobs and run concurrently;
    each fit's train and held-out accuracy come from one aggregation.
    """
    from concurrent.futures import ThreadPoolExecutor
    # standardised numeric design: no encoding fitted on labels of the held-out folds
    data, _ = numeric_scaled(spark, base_dir)
    data = data.where("sample_set <> 'oot'").withColumn("fold", F.pmod(F.xxhash64(S.ID), F.lit(folds))).cache()
    data.count()  # fill the cache before the concurrent fits read it
    values = [10 ** (-6 + 5 * i / 4) for i in range(5)]

    def run(task):
        v, k = task
        model = LinearSVC(regParam=v, maxIter=50, tol=1e-3, standardization=False).fit(data.where(F.col("fold") != k))
        scored = model.transform(data).withColumn("ok", (F.col("prediction") == F.col("label")).cast("double"))
        acc = {r["held"]: r["a"] for r in
               scored.groupBy((F.col("fold") == k).alias("held")).agg(F.avg("ok").alias("a")).collect()}
        return v, acc.get(False), acc.get(True)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, [(v, k) for v in values for k in range(folds)]))
    rows = []
    for v in values:
        tr = [a for val, a, _ in results if val == v]
        va = [b for val, _, b in results if val == v]
        rows.append((v, float(np.mean(tr)), float(np.std(tr)), float(np.mean(va)), float(np.std(va))))
    return spark.createDataFrame(rows, "reg_param double, train_mean double, train_std double, "
                                       "valid_mean double, valid_std double")


def mlp_classifier(spark, base_dir):
    """Dense network (32, 16) on standardised features, stopped on validation loss; AUC per set."""
    data, feats = numeric_scaled(spark, base_dir)
    train, valid = _split(data)
    model, iters, _ = M.mlp_early_stopped(train, valid, [len(feats), 32, 16, 2], chunk=20, max_iter=240,
                                          patience_chunks=3)
    scored = model.transform(data).withColumn("p", M.positive_probability())
    return _metrics(spark, f"mlp_{iters}_iterations", scored)


def _selection_train(spark, base_dir):
    """Selection input: imputed numbers and the weight of evidence of categorical levels, all standardised.

    Coefficients are comparable, and levels enter linear models by their risk, not by their order.
    """
    apps = S.load_applications(spark, base_dir)
    coded = _in_row(apps, cut_lineage(B.woe_fit(S.level_long(apps, S.CATEGORICAL), S.LABEL)), S.CATEGORICAL, "woe", 0.0)
    feats = S.NUMERIC + S.CATEGORICAL
    data = SC.impute_mean(coded, S.ID, S.NUMERIC, keep=[S.LABEL, *S.CATEGORICAL])
    return SC.scale_standard(data, S.ID, feats, keep=[S.LABEL]).withColumnRenamed(S.LABEL, "label"), feats


def select_stepwise(spark, base_dir):
    """Forward-backward stepwise selection by AIC of logistic fits: the accepted steps."""
    train, feats = _selection_train(spark, base_dir)
    _, history = M.stepwise_aic(train.cache(), feats)
    return spark.createDataFrame(history, "step int, action string, feature string, aic double")


def select_rfe(spark, base_dir):
    """Recursive elimination of the weakest logistic coefficient until ten features remain."""
    train, feats = _selection_train(spark, base_dir)
    return spark.createDataFrame(M.recursive_elimination(train.cache(), feats, 10),
                                 "feature string, rank int, selected boolean")


def select_l1(spark, base_dir):
    """Features with a non-zero coefficient in an L1 logistic regression with C = 0.1."""
    train, feats = _selection_train(spark, base_dir)
    return spark.createDataFrame(M.l1_selection(train.cache(), feats, 0.1),
                                 "feature string, coefficient double, selected boolean")


def select_tree_importance(spark, base_dir):
    """Features whose boosted-tree importance is at least the mean importance."""
    train, feats = _selection_train(spark, base_dir)
    return spark.createDataFrame(M.tree_importance_selection(train.cache(), feats),
                                 "feature string, importance double, selected boolean")


def attribution_summary(spark, base_dir, top: int = 5, max_rounds: int = 10000, patience: int = 30):
    """Mean absolute per-feature path contribution of early-stopped boosted trees; top five features."""
    data, feats = numeric_design(spark, base_dir)
    model, _, _ = M.early_stopped_gbt(*_split(data), max_rounds, patience, S.ID, **BOOST_PARAMS)
    model.setLeafCol("leaf")
    rows, _ = M.tree_path_table(model)
    paths = spark.createDataFrame(rows, "tree int, leaf int, f int, c double").where("f >= 0")
    leaves = (model.transform(data).select(S.ID, F.posexplode(vector_to_array("leaf")).alias("tree", "leaf"))
              .withColumn("leaf", F.col("leaf").cast("int")))
    contrib = leaves.join(F.broadcast(paths), ["tree", "leaf"]).groupBy(S.ID, "f").agg(F.sum("c").alias("c"))
    n = data.count()
    per_f = contrib.groupBy("f").agg((F.sum(F.abs("c")) / F.lit(n)).alias("mean_abs_contribution"))
    names = spark.createDataFrame(list(enumerate(feats)), "f int, feature string")
    ranked = per_f.join(F.broadcast(names), "f").orderBy(F.col("mean_abs_contribution").desc(), "feature").limit(top)
    return ranked.select("feature", "mean_abs_contribution")


def _order_features(spark, base_dir):
    of = nan_to_null(read_table(spark, base_dir, "order_features"))
    cols = [c for c in of.columns if c.startswith("orderv1_")]
    filled = of.select("order_no", F.col("label").cast("double").alias("label"),
                       *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])
    return M.assemble(filled, cols).cache(), cols


def gbt_leaf_features(spark, base_dir, trees: int = 100):
    """One-hot leaf of each of 100 boosted trees per order: (order_no, feature 'fea_{tree}_{leaf}', 1)."""
    data, _ = _order_features(spark, base_dir)
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=3, seed=1, leafCol="leaf").fit(data)
    leaves = model.transform(data).select("order_no", F.posexplode(vector_to_array("leaf")).alias("tree", "leaf"))
    return leaves.select("order_no", "tree", F.col("leaf").cast("int").alias("leaf"),
                         F.format_string("fea_%d_%d", "tree", F.col("leaf").cast("int")).alias("feature"),
                         F.lit(1).alias("value"))


def cluster_features(spark, base_dir, k: int = 5):
    """Five-cluster k-means group and signed per-feature distance to the group centre."""
    data, cols = _order_features(spark, base_dir)
    model = M.kmeans_fit(data, k, seed=1)
    centres = model.clusterCenters()
    grouped = model.transform(data)
    dist = [(F.col(c) - F.element_at(F.array(*[F.lit(float(cen[i])) for cen in centres]),
                                     F.col("group") + 1)).alias(f"{c}_distance") for i, c in enumerate(cols)]
    return grouped.select("order_no", F.col("group").cast("int").alias("group"), *dist)


def _fitted_and_new(spark, base_dir):
    """Order features with ``is_new``: false for the first 80% by order_no, which fit, true for the rest."""
    data, cols = _order_features(spark, base_dir)
    return positional_sets(data, ["order_no"], [("fit", 0.8)], "new").withColumn(
        "is_new", F.col("set") == "new").drop("set").cache(), cols


def leaf_encoder_apply(spark, base_dir, trees: int = 100):
    """Leaf features of every order from a saved encoder fitted on the first 80% of orders.

    The encoder is ``trees`` boosted trees and a numbering of their leaves, tree
    after tree. ``leaves`` has the number of the leaf in each tree that the order
    falls into: the positions of the ones in a one-hot coding.
    """
    out = new_output_dir(spark, "leaf_encoder")
    data, _ = _fitted_and_new(spark, base_dir)
    fit = data.where("NOT is_new")
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=3, seed=1, leafCol="leaf").fit(fit)
    model.write().save(f"{out}/trees")
    used = model.transform(fit).select(F.posexplode(vector_to_array("leaf")).alias("tree", "leaf")).distinct()
    number = F.row_number().over(Window.orderBy("tree", "leaf"))  # as many rows as the trees have leaves
    used.withColumn("number", number).write.parquet(f"{out}/leaves")

    encoder = GBTClassificationModel.load(f"{out}/trees")
    numbers = [[0] * (1 << encoder.getMaxDepth()) for _ in range(trees)]
    for row in spark.read.parquet(f"{out}/leaves").collect():
        numbers[row.tree][int(row.leaf)] = row.number
    numbers = F.array(*[F.array(*map(F.lit, tree)) for tree in numbers])
    leaves = F.transform("leaf", lambda leaf, tree: F.get(F.get(numbers, tree), leaf.cast("int")))
    return (encoder.transform(data).select("order_no", "is_new", vector_to_array("leaf").alias("leaf"))
            .select("order_no", "is_new", leaves.alias("leaves")))


CLUSTER_INPUTS = ["orderv1_age", "orderv1_90_workday_application_amount_mean", "orderv1_history_order_num",
                  "orderv1_max_overdue_days"]


def cluster_model_apply(spark, base_dir, k: int = 5):
    """Group of every order, and its signed distance to the group's centre, from saved clusters.

    The clusters are fitted on the first 80% of orders, unscaled, until they settle.
    """
    out = new_output_dir(spark, "clusters")
    data, _ = _fitted_and_new(spark, base_dir)
    data = M.assemble(data.drop("features"), CLUSTER_INPUTS)
    KMeans(k=k, seed=1, maxIter=500, tol=1e-9, predictionCol="group").fit(data.where("NOT is_new")).write().save(out)
    model = KMeansModel.load(out)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in centre]) for centre in model.clusterCenters()])
    return model.transform(data).select("order_no", "is_new", "group", *[
        (F.col(c) - F.get(F.get(centres, F.col("group")), F.lit(i))).alias(f"{c}_distance")
        for i, c in enumerate(CLUSTER_INPUTS)])


def _numeric_imputed(spark, base_dir):
    apps = S.load_applications(spark, base_dir)
    return SC.impute_mean(apps.withColumn("label", F.col(S.LABEL).cast("double")), S.ID, S.NUMERIC, keep=["label"])


def pca_variance(spark, base_dir, share: float = 0.9):
    """Centred principal components of the numeric features; the fewest explaining 90% of variance."""
    data = _numeric_imputed(spark, base_dir)
    stats = SC.fit_stats(data, S.NUMERIC)
    centred = data.select(S.ID, *[(F.col(f) - F.lit(stats[f]["mean"])).alias(f) for f in S.NUMERIC])
    vec = M.assemble(centred, S.NUMERIC).cache()
    full = PCA(k=len(S.NUMERIC), inputCol="features", outputCol="pc").fit(vec)
    k = int(np.searchsorted(np.cumsum(full.explainedVariance.toArray()), share - 1e-12) + 1)
    pcs = full.pc.toArray()[:, :k]
    signs = np.sign(pcs[np.abs(pcs).argmax(axis=0), range(k)])
    cols = [sum((F.col(f) * float(pcs[i, j] * signs[j]) for i, f in enumerate(S.NUMERIC)), F.lit(0.0))
            for j in range(k)]
    return centred.select(S.ID, F.array(*cols).alias("components"))


def lda_project(spark, base_dir):
    """One-component linear discriminant: w = Sw^-1 (m1 - m0) from one pass of class sums."""
    data = _numeric_imputed(spark, base_dir)
    w = discriminant_direction(data, S.NUMERIC, "label")
    return data.select(S.ID, sum((F.col(f) * float(w[i]) for i, f in enumerate(S.NUMERIC)), F.lit(0.0)).alias("ld1"))


def landmark_project(spark, base_dir, landmarks: int = 50, dims: int = 10):
    """Ten-dimensional landmark MDS of all features, coded and standardised."""
    scaled, features = numeric_scaled(spark, base_dir)
    return landmark_mds(scaled, S.ID, features, landmarks, dims)


def knn_neighbours(spark, base_dir, k: int = 5):
    """The five nearest other embedding vectors of every vector (Euclidean, ties by smaller id)."""
    emb = read_table(spark, base_dir, "embeddings")
    return exact_knn(emb, "vec_id", "embedding", k)

