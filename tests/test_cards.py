"""The scorecard and what follows from it, against plain computations with numpy and pandas."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from scoreloom.operators import cards as CD
from scoreloom.plans import cards
from scoreloom.plans import scorecard as S


def plain_card(apps):
    """Levels, points and scores of all applications, from the definitions."""
    fit, y = (apps.month != "2020-05").to_numpy(), apps.creditability.to_numpy()
    features = [c for c in apps.columns if c not in ("app_id", "month", "creditability")]
    levels = {}
    for f in features:
        if f in S.NUMERIC:
            x = apps[f].astype(float)
            edges = np.unique(np.quantile(x[fit].dropna(), np.arange(1, 6) / 6))
            levels[f] = np.where(x.isna(), -1, np.searchsorted(edges, x.fillna(0), side="right")).astype(str)
        else:
            levels[f] = apps[f].fillna("nan").astype(str).to_numpy()
    woes, columns = {}, []
    for f in features:
        woe = {}
        for level in set(levels[f]):
            here = fit & (levels[f] == level)
            b, g = (here & (y == 1)).sum(), (here & (y == 0)).sum()
            woe[level] = math.log((b + 1) / ((fit & (y == 1)).sum() + 2) / ((g + 1) / ((fit & (y == 0)).sum() + 2))) if b + g else 0.0
        woes[f] = woe
        column = np.array([woe[level] for level in levels[f]])
        deviation = column[fit].std()
        columns.append((column - column[fit].mean()) / deviation if deviation > 1e-12 else column * 0)
    x = np.column_stack([*columns, np.ones(len(apps))])
    w, ridge = np.zeros(x.shape[1]), np.append(np.ones(len(features)), 0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[fit] @ w))
        w = w - np.linalg.solve((x[fit].T * (p * (1 - p))) @ x[fit] + np.diag(ridge), x[fit].T @ (p - y[fit]) + ridge * w)
    b = 60 / math.log(2)
    points = {(f, level): -b * w[i] * columns[i][levels[f] == level][0] for i, f in enumerate(features) for level in woes[f]}
    points["base", "base"] = 600 + b * math.log(1 / 15) - b * w[-1]
    scores = points["base", "base"] - b * x[:, :-1] @ w[:-1]
    return levels, woes, points, scores, fit


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    apps = pd.read_parquet(os.path.join(folder, "applications.parquet"))
    return folder, apps, plain_card(apps)


def test_points_are_those_of_the_exact_optimum(spark, tables):
    folder, apps, (levels, woes, points, _, fit) = tables
    rows = cards.scorecard_points(spark, folder).collect()
    assert len(rows) == len(points)
    for r in rows:
        assert abs(r.points - points[r.feature, r.level]) < 1e-4
        if r.feature != "base":
            here = fit & (levels[r.feature] == r.level)
            assert r.n == here.sum() and abs(r.woe - woes[r.feature][r.level]) < 1e-9
            assert r.bad_rate is None if not r.n else abs(r.bad_rate - apps.creditability[here].mean()) < 1e-12


def test_monitoring_matches_plain_statistics(spark, tables):
    folder, apps, (*_, scores, fit) = tables
    edges = np.quantile(scores[fit], np.arange(1, 6) / 6)
    base = np.bincount(np.searchsorted(edges, scores[fit], side="right"), minlength=6) / fit.sum()
    got = {r.month: r for r in cards.scorecard_monitoring(spark, folder).collect()}
    assert set(got) == set(apps.month.dropna())
    for month, r in got.items():
        here = (apps.month == month).to_numpy()
        s, y = scores[here].round(6), apps.creditability[here].to_numpy()
        good, bad = s[y == 0], s[y == 1]
        assert (r.n, round(r.bad_rate, 9)) == (len(s), round(y.mean(), 9)) and abs(r.mean_score - s.mean()) < 1e-3
        auc = ((bad[:, None] < good).sum() + (bad[:, None] == good).sum() / 2) / len(good) / len(bad)
        ks = max(abs((bad <= v).mean() - (good <= v).mean()) for v in s)
        share = np.bincount(np.searchsorted(edges, scores[here], side="right"), minlength=6) / len(s)
        both = (share > 0) & (base > 0)
        assert abs(r.auc - auc) < 1e-3 and abs(r.ks - ks) < 5e-3
        assert abs(r.psi - ((share - base) * np.log(share / base, where=both, out=np.zeros(6)))[both].sum()) < 5e-3


def test_reasons_and_cutoffs_follow_from_the_points(spark, tables):
    folder, apps, (levels, _, points, scores, fit) = tables
    got = {r.app_id: r for r in cards.score_reasons(spark, folder).collect()}
    for i in range(0, len(apps), 97):
        r = got[apps.app_id[i]]
        assert abs(r.score - scores[i]) <= 0.5001
        lost = sorted((points[f, level[i]], f) for f, level in levels.items() if points[f, level[i]] < -1e-6)
        assert [x.feature for x in r.reasons if x.points < -1e-6] == [f for _, f in lost]
    rows = cards.approval_cutoffs(spark, folder).collect()
    for name, here in (("fit", fit), ("oot", ~fit)):
        s, y = np.round(scores[here]), apps.creditability[here].to_numpy()
        mine = sorted((r.cutoff, r) for r in rows if r.sample == name)
        assert [c for c, _ in mine] == list(range(int(np.round(scores).min()), int(np.round(scores).max()) + 2))
        for cutoff, r in mine[::25]:
            assert abs(r.approved - (s >= cutoff).sum()) <= 1
            assert abs(r.bads_declined - (s[y == 1] < cutoff).mean()) < 0.02
        assert mine[0][1].approved == len(s) and mine[-1][1].approved == 0 and mine[-1][1].bad_rate is None


def test_saved_card_scores_new_rows(spark, tmp_path):
    rows = spark.createDataFrame([(i, float(i % 7), f"t{i % 90}", int(i % 3 == 0), i < 300) for i in range(400)],
                                 "id long, x double, t string, y int, fit boolean")
    folder = str(tmp_path / "card")
    CD.fit_card(rows, ["x"], ["t"], "y", "fit", "id", folder)  # more levels than are looked up inside the row
    new = spark.createDataFrame([(1, None, None), (2, 3.0, "never seen"), (3, 3.0, "t3")], "id long, x double, t string")
    scores = {r.id: r for r in CD.score_rows(new, folder, "id").collect()}
    assert all(r.score is not None for r in scores.values()) and scores[2].parts[0] == scores[3].parts[0]
    known = {r.id: r.score for r in CD.score_rows(rows, folder, "id").collect()}
    assert scores[3].score == pytest.approx(known[3]) and len(set(known.values())) > 7


def test_card_without_both_labels_has_no_points(spark, tmp_path):
    rows = spark.createDataFrame([(i, 1.0, "a", 0, True) for i in range(9)], "id long, x double, t string, y int, fit boolean")
    CD.fit_card(rows, ["x"], ["t"], "y", "fit", "id", str(tmp_path / "card"))
    assert all(r.points is None for r in spark.read.parquet(str(tmp_path / "card/levels")).collect())
    assert all(r.score is None for r in CD.score_rows(rows, str(tmp_path / "card"), "id").collect())
