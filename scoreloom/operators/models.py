"""Model training, selection, tuning and explanation on Spark ML.

Feature tables are assembled once and cached; iterative procedures (stepwise,
recursive elimination, tuning, early stopping) run their fits as Spark jobs
from a small driver loop, and only fitted coefficients or scalar metrics come
back to the driver.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .evaluation import auc_exact

# Rows whose scores are ranked in one task, and rows that show where to cut the scores into such ranges.
RANGE_ROWS, EDGE_ROWS = 500_000, 2_000


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df)


def positive_probability(col: str = "probability") -> F.Column:
    return vector_to_array(col)[1]


def auc_value(scored: DataFrame, score: str = "p", label: str = "label") -> float | None:
    return auc_exact(scored, score, label).first()["auc"]


def metrics_by_set(scored: DataFrame, set_col: str = "sample_set", label: str = "label",
                   score: str = "p", prediction: str | None = "prediction") -> list[tuple]:
    """[(set, rows, auc, accuracy)] per sample set of a scored table."""
    # Written once: both measures and all sets read the scores, which a model would otherwise compute again each time.
    needed = [F.col(c) for c in dict.fromkeys([set_col, label, *filter(None, [score, prediction])])]
    scored = cut_lineage(scored.select(*needed))
    aucs = {r[set_col]: r["auc"] for r in auc_exact(scored, score, label, by=[set_col]).collect()} if score else {}
    right = F.avg((F.col(prediction) == F.col(label)).cast("double")) if prediction else F.lit(None)
    return [(r[set_col], r["n"], aucs.get(r[set_col]), r["acc"]) for r in
            scored.groupBy(set_col).agg(F.count(F.lit(1)).alias("n"), right.alias("acc")).orderBy(set_col).collect()]


def l2_logistic(n_train: int, c: float = 1.0, **kw) -> LogisticRegression:
    """Logistic regression with the penalty 1/(2C) ||w||^2 on the summed log-loss (regParam = 1/(C n))."""
    return LogisticRegression(regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
                              maxIter=kw.pop("maxIter", 100), tol=kw.pop("tol", 1e-6), **kw)


def _logistic_sums(data: DataFrame, models: list[tuple[list[int], np.ndarray]]) -> np.ndarray:
    """Log-likelihood, gradient and information matrix of every model, one after the other, in one pass.

    ``data`` has the label first. A model is its columns, 0 being the intercept, and their coefficients.
    """
    def sums(batches):
        total = [np.zeros(1 + len(b) + len(b) ** 2) for _, b in models]
        for batch in batches:
            y, *x = (column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns)
            x = np.column_stack([np.ones(len(y)), *x])
            for part, (columns, coefficients) in zip(total, models):
                z = x[:, columns]
                margin = z @ coefficients
                p = 0.5 + 0.5 * np.tanh(margin / 2)
                part += np.concatenate([[(y * margin - np.logaddexp(0, margin)).sum()], (y - p) @ z,
                                        ((z * (p * (1 - p))[:, None]).T @ z).ravel()])
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate(total).tobytes()]})

    return data.mapInArrow(sums, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums)).treeReduce(np.add)


def logistic_fits(data: DataFrame, models: list[tuple[list[int], np.ndarray]], max_iter: int = 25,
                  tol: float = 1e-7) -> list[tuple[float, np.ndarray]]:
    """(log-likelihood, coefficients) of unpenalised logistic fits, from the given start of each.

    Newton's method for all models at once: each iteration is one pass over
    ``data``, which only models that haven't settled take part in.
    """
    models, fits, open_ = list(models), [(-math.inf, b) for _, b in models], list(range(len(models)))
    for _ in range(max_iter):
        if not open_:
            break
        sums, at, still = _logistic_sums(data, [models[i] for i in open_]), 0, []
        for i in open_:
            columns, b = models[i]
            n = len(b)
            value, gradient, information = sums[at], sums[at + 1:at + 1 + n], sums[at + 1 + n:at + 1 + n + n * n]
            at += 1 + n + n * n
            if value < fits[i][0]:  # the last step went too far
                models[i] = columns, (b + fits[i][1]) / 2
                still.append(i)
                continue
            step = np.linalg.lstsq(information.reshape(n, n), gradient, rcond=1e-12)[0]
            gain = gradient @ step / 2
            fits[i] = value, b
            models[i] = columns, b + step
            if gain > tol:
                still.append(i)
            else:
                fits[i] = value + gain, b + step
        open_ = still
    return fits


def stepwise_aic(train: DataFrame, candidates: list[str], label: str = "label"):
    """Forward-backward selection by AIC of logistic fits. Returns [(step, action, feature, aic)].

    Every step lowers the AIC, so the search ends by itself.

    All fits of one step share their passes over the data and start from the
    coefficients selected so far; the AIC of a feature set is fitted once and
    remembered.
    """
    data = train.select(label, *candidates)
    known: dict[frozenset, tuple[float, dict]] = {}

    def fit(feature_sets: list[list[str]], start: dict[str | None, float]) -> list[float]:
        new = [[None, *cols] for cols in feature_sets if frozenset(cols) not in known]
        models = [([candidates.index(f) + 1 if f else 0 for f in cols], np.array([start.get(f, 0.0) for f in cols])) for cols in new]
        for cols, (likelihood, coefficients) in zip(new, logistic_fits(data, models)):
            known[frozenset(cols[1:])] = 2 * len(cols) - 2 * float(likelihood), dict(zip(cols, coefficients))
        return [known[frozenset(cols)][0] for cols in feature_sets]

    selected: list[str] = []
    history = []
    current = fit([selected], {})[0]
    for step in count():
        moves = [("add", f, selected + [f]) for f in candidates if f not in selected]
        moves += [("drop", f, [g for g in selected if g != f]) for f in selected]
        aics = fit([cols for _, _, cols in moves], known[frozenset(selected)][1])
        best = (current, None, None)
        for (action, f, _), a in zip(moves, aics):
            if a < best[0] - 1e-9:
                best = (a, action, f)
        if best[1] is None:
            break
        current, action, f = best
        selected = selected + [f] if action == "add" else [g for g in selected if g != f]
        history.append((step + 1, action, f, float(current)))
    return selected, history


def recursive_elimination(train: DataFrame, features: list[str], keep: int, label: str = "label"):
    """Drop the feature with the smallest squared coefficient until ``keep`` remain. Returns [(feature, rank)]."""
    remaining = list(features)
    order = []
    n = train.count()
    while len(remaining) > keep:
        model = l2_logistic(n, 1.0, labelCol=label).fit(assemble(train, remaining))
        coefs = model.coefficients.toArray()
        weakest = int(np.argmin(coefs ** 2))
        order.append(remaining.pop(weakest))
    ranks = {f: 1 for f in remaining}
    for i, f in enumerate(reversed(order)):
        ranks[f] = i + 2
    return [(f, ranks[f], ranks[f] == 1) for f in features]


def l1_selection(train: DataFrame, features: list[str], c: float = 0.1, label: str = "label",
                 threshold: float = 1e-5):
    n = train.count()
    model = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=1.0, standardization=False,
                               maxIter=200, labelCol=label).fit(assemble(train, features))
    coefs = model.coefficients.toArray()
    return [(f, float(w), bool(abs(w) > threshold)) for f, w in zip(features, coefs)]


def tree_importance_selection(train: DataFrame, features: list[str], label: str = "label", seed: int = 1):
    model = GBTClassifier(labelCol=label, maxIter=100, maxDepth=3, seed=seed).fit(assemble(train, features))
    imp = model.featureImportances.toArray()
    mean = float(imp.mean()) if len(imp) else 0.0
    return [(f, float(v), bool(v >= mean)) for f, v in zip(features, imp)]


def gbt(**params) -> GBTClassifier:
    return GBTClassifier(labelCol="label", featuresCol="features", **params)


def best_rounds(losses: list[float], patience: int) -> int:
    """Number of rounds at the lowest loss, scanning until ``patience`` rounds bring no improvement."""
    best_i, best = 0, float("inf")
    for i, v in enumerate(losses):
        if v < best - 1e-12:
            best_i, best = i, v
        elif i - best_i >= patience:
            break
    return best_i + 1


def leaf_value_table(model) -> list[tuple]:
    """(tree, leaf, weighted leaf value) of a tree ensemble, leaves numbered left to right as in
    Spark's leaf index column; bounded by trees x 2^depth rows."""
    rows = []
    for t, (tree, wt) in enumerate(zip(model.trees, model.treeWeights)):
        counter = [0]

        def walk(node):
            if node.getClass().getSimpleName() == "LeafNode":
                rows.append((t, counter[0], float(wt * node.prediction())))
                counter[0] += 1
                return
            walk(node.leftChild())
            walk(node.rightChild())

        walk(tree._java_obj.rootNode())
    return rows


def _round_margins(model):
    """Function from leaf numbers, a row per row and a column per tree, to the margin after each boosting round."""
    table = leaf_value_table(model)
    values = np.zeros((len(model.trees), max(leaf for _, leaf, _ in table) + 1))
    for tree, leaf, value in table:
        values[tree, leaf] = value
    return lambda leaves: np.cumsum(values[np.arange(len(values)), leaves.reshape(-1, len(values)).astype(int)], axis=1)


def margin_by_round(model, df: DataFrame, id_col: str, label: str = "label") -> DataFrame:
    """(id, label, round, margin): the ensemble margin of every row after each boosting round.

    Each row looks up and adds its own leaf values, so nothing is joined or shuffled.
    """
    of_leaves = _round_margins(model)

    @F.pandas_udf("array<double>")
    def margins(leaves: pd.Series) -> pd.Series:
        return pd.Series(list(of_leaves(np.array(leaves.tolist()))), dtype=object)

    leaves = model.copy().setLeafCol("_leaf").transform(df)
    return (leaves.select(id_col, label, F.posexplode(margins(vector_to_array("_leaf"))).alias("tree", "margin"))
            .select(id_col, label, (F.col("tree") + 1).alias("round"), "margin"))


def auc_by_round(model, valid: DataFrame, id_col: str, label: str = "label",
                 range_rows: int = RANGE_ROWS) -> list[float | None]:
    """Exact validation AUC after each boosting round (one distributed job for all rounds).

    The margins of a round are cut into ranges of about ``range_rows`` rows, and
    travel packed. A task counts the ordered pairs of labels inside a range; those
    across ranges follow from the number of labels in each.
    """
    of_leaves, rounds = _round_margins(model), len(model.trees)
    scored = model.copy().setLeafCol("_leaf").transform(valid).select(
        F.xxhash64(id_col).alias("hash"), F.coalesce(F.col(label).cast("int") == 1, F.lit(False)).alias("one"),
        vector_to_array("_leaf").alias("leaves"))
    rows, edges = valid.count(), np.empty((0, rounds))
    ranges = rows // range_rows + 1
    if ranges > 1:  # a few rows show where to cut; every row is ranked
        shown = F.pmod("hash", F.lit(rows // EDGE_ROWS + 1)) == 0
        some = scored.where(shown).select("leaves").limit(2 * EDGE_ROWS).collect()
        if some:
            edges = np.quantile(of_leaves(np.array([r.leaves for r in some])), np.arange(1, ranges) / ranges, axis=0)

    def pack(batches):
        for batch in batches:
            ones, packed = batch["one"].to_numpy(zero_copy_only=False), []
            for k, margins in enumerate(of_leaves(batch["leaves"].flatten().to_numpy()).T):
                values, at = np.unique(margins, return_inverse=True)
                counts = np.stack([np.bincount(at[keep], minlength=len(values)) for keep in (ones, ~ones)], axis=1)
                cuts = [0, *np.searchsorted(values, edges[:, k], side="right"), len(values)]
                packed += [{"round": k, "range": i, "margins": values[a:b].tobytes(), "counts": counts[a:b].astype("i4").tobytes()}
                           for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pylist(packed, pa.schema([
                ("round", pa.int32()), ("range", pa.int32()), ("margins", pa.binary()), ("counts", pa.binary())]))

    def count_pairs(table):
        """Rows of both labels in a range, and pairs in which label 1 has the higher margin; equal ones count half."""
        values, at = np.unique(np.frombuffer(b"".join(table["margins"].to_pylist())), return_inverse=True)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "i4").reshape(-1, 2)
        ones, zeros = (np.bincount(at, counts[:, i], len(values)) for i in (0, 1))
        return pa.table({"round": table["round"][:1], "range": table["range"][:1], "ones": [ones.sum()], "zeros": [zeros.sum()],
                         "ordered": [(ones * (np.cumsum(zeros) - zeros / 2)).sum()]})

    found = (scored.drop("hash").mapInArrow(pack, "round int, range int, margins binary, counts binary").groupBy("round", "range")
             .applyInArrow(count_pairs, "round int, range int, ones double, zeros double, ordered double").collect())
    ones, zeros, ordered = np.zeros((3, rounds))
    for r in sorted(found, key=lambda r: r.range):
        ordered[r.round] += r.ordered + r.ones * zeros[r.round]
        ones[r.round] += r.ones
        zeros[r.round] += r.zeros
    return [float(pairs / (n1 * n0)) if n1 and n0 else None for pairs, n1, n0 in zip(ordered, ones, zeros)]


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """``model`` as it was after ``rounds`` rounds of boosting."""
    gateway, fitted = SparkContext._active_spark_context._gateway, model._java_obj
    jvm = gateway.jvm
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(fitted.trees()[:rounds], model.treeWeights)):
        trees[i], weights[i] = tree, weight
    return model._copyValues(GBTClassificationModel(
        jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, trees, weights)))


def boosting_rounds(train: DataFrame, valid: DataFrame, max_rounds: int, patience: int, id_col: str,
                    first_fit: int = 64, **params):
    """Round count of the highest validation AUC, the scan stopping after ``patience`` rounds without
    a gain (at most ``max_rounds``). Returns (fitted model, rounds, AUC of each fitted round).

    A fit of k rounds is the first k rounds of any longer fit with the same seed,
    so rounds are fitted in a doubling schedule (64, 128, ...) until the patience
    window closes inside the fitted rounds: the same answer as one fit of
    ``max_rounds`` at a fraction of its cost.
    """
    k = min(first_fit, max_rounds)
    while True:
        model = gbt(maxIter=k, **params).fit(train)
        aucs = auc_by_round(model, valid, id_col)
        rounds = best_rounds([-(a if a is not None else float("-inf")) for a in aucs], patience)
        if rounds + patience <= len(aucs) or k >= max_rounds or len(model.trees) < k:
            return model, rounds, aucs
        k = min(2 * k, max_rounds)


def early_stopped_gbt(train: DataFrame, valid: DataFrame, max_rounds: int, patience: int, id_col: str,
                      first_fit: int = 64, **params):
    """Boosted trees with as many rounds as ``boosting_rounds`` finds. Returns (model, rounds, aucs)."""
    model, rounds, aucs = boosting_rounds(train, valid, max_rounds, patience, id_col, first_fit, **params)
    return first_rounds(model, rounds), rounds, aucs


def cv_rounds(data: DataFrame, folds: int, max_rounds: int, patience: int, id_col: str,
              fold_col: str = "fold", first_fit: int = 64, **params):
    """Boosting rounds by k-fold cross-validation: mean held-out AUC per round, patience rule.

    Folds are fitted concurrently (independent Spark jobs); each fold's AUC of
    every round comes from one job over its held-out rows. Rounds grow in the
    doubling schedule of ``boosting_rounds`` until the patience window closes.
    """
    def run(k, rounds):
        model = gbt(maxIter=rounds, **params).fit(data.where(F.col(fold_col) != k))
        aucs = auc_by_round(model, data.where(F.col(fold_col) == k), id_col)
        aucs += [aucs[-1]] * (rounds - len(aucs))  # a fit that stopped early keeps its last value
        return np.array([a if a is not None else np.nan for a in aucs])

    fitted = min(first_fit, max_rounds)
    with ThreadPoolExecutor(max_workers=folds) as pool:
        while True:
            per_fold = list(pool.map(lambda k: run(k, fitted), range(folds)))
            mean = list(np.nanmean(np.vstack(per_fold), axis=0))
            best = best_rounds([-a for a in mean], patience)
            if best + patience <= len(mean) or fitted >= max_rounds:
                return best, mean
            fitted = min(2 * fitted, max_rounds)


def evaluate_param_maps(train: DataFrame, valid: DataFrame, param_maps: list[dict], max_rounds: int, patience: int,
                        id_col: str, parallelism: int = 8) -> list[tuple[int, float | None]]:
    """(rounds, validation AUC) of each parameter map, every fit stopped early; fits run concurrently."""
    def run(params):
        _, rounds, aucs = boosting_rounds(train, valid, max_rounds, patience, id_col, **params)
        return rounds, aucs[rounds - 1]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, param_maps))


def random_param_maps(space: dict, trials: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        out.append({k: rng.uniform(lo, hi) for k, (lo, hi) in space.items()})
    return out


def linear_svc(n_train: int, c: float) -> LinearSVC:
    return LinearSVC(regParam=1.0 / (c * max(n_train, 1)), maxIter=100, tol=1e-3, standardization=False)


def random_fourier(df: DataFrame, features: list[str], dims: int, gamma: float, seed: int,
                   out: str = "rff") -> DataFrame:
    """z(x) = sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi): an RBF kernel in D columns.

    The projection is one matrix product per Arrow batch (vectorised UDF);
    W is a small fixed matrix shipped with the function.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(len(features), dims))
    b = rng.uniform(0, 2 * math.pi, size=dims)
    scale = math.sqrt(2.0 / dims)

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        z = np.cos(np.vstack(x.to_numpy()).astype(float) @ w + b) * scale
        return pd.Series(list(z))

    x = F.array(*[F.col(f).cast("double") for f in features])
    return df.withColumn(out, array_to_vector(project(x)))


def mlp_early_stopped(train: DataFrame, valid: DataFrame, layers: list[int], chunk: int, max_iter: int,
                      patience_chunks: int, seed: int = 1):
    """Train in chunks of iterations, warm-starting from the previous weights; stop when the
    validation log-loss has not improved for ``patience_chunks`` chunks; keep the best weights."""
    weights = None
    best = (float("inf"), None, 0)
    stale = 0
    done = 0
    while done < max_iter:
        mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=chunk, seed=seed, blockSize=16,
                                            solver="l-bfgs", labelCol="label")
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(train)
        weights = model.weights
        done += chunk
        p = positive_probability()
        scored = model.transform(valid).withColumn("p", F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12)))
        loss = scored.agg(F.avg(-(F.col("label") * F.log("p") + (1 - F.col("label")) * F.log(1 - F.col("p"))))).first()[0]
        if loss < best[0] - 1e-9:
            best, stale = (loss, model, done), 0
        else:
            stale += 1
            if stale >= patience_chunks:
                break
    return best[1], best[2], best[0]


def tree_path_table(model) -> list[tuple]:
    """(tree, leaf, feature_index, contribution) rows and base values of a tree ensemble.

    Leaves are numbered in preorder, as Spark's leaf index column numbers them;
    the contribution of a split is the change of the node value along the path,
    times the tree weight. Summed with the base value they give the margin.
    """
    trees = model.trees if hasattr(model, "trees") else [model]
    weights = list(model.treeWeights) if hasattr(model, "treeWeights") else [1.0] * len(trees)
    rows, base = [], 0.0
    for t, (tree, wt) in enumerate(zip(trees, weights)):
        root = tree._java_obj.rootNode()
        base += wt * root.prediction()
        counter = [0]

        def walk(node, contrib):
            if node.getClass().getSimpleName() == "LeafNode":
                leaf = counter[0]
                counter[0] += 1
                for f, c in contrib.items():
                    rows.append((t, leaf, f, wt * c))
                if not contrib:
                    rows.append((t, leaf, -1, 0.0))
                return
            f = node.split().featureIndex()
            for child in (node.leftChild(), node.rightChild()):
                d = dict(contrib)
                d[f] = d.get(f, 0.0) + child.prediction() - node.prediction()
                walk(child, d)

        walk(root, {})
    return rows, base


def kmeans_fit(data: DataFrame, k: int, seed: int):
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="group").fit(data)

