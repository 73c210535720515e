import math
import os

import numpy as np
import pandas as pd
import pytest

from scoreloom.operators.rules import mine_rules
from scoreloom.plans import screening
from scoreloom.plans import scorecard as S


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def apps(folder):
    return pd.read_parquet(os.path.join(folder, "applications.parquet")).sort_values("app_id").reset_index(drop=True)


def plain_rules(apps):
    """Every rule by comparing the rows of every two conditions."""
    conditions = []
    for f in sorted(set(apps.columns) - {"app_id", "month", "creditability"}):
        conditions.append((f, f"{f} is missing", None, apps[f].isna()))
        if f in S.NUMERIC:
            x = apps[f].astype(float)
            for k in range(1, 6):
                edge = x.min() + k * ((x.max() - x.min()) / 6)
                conditions += [(f, f"{f} > e{k}", edge, x > edge), (f, f"{f} <= e{k}", edge, x <= edge)]
        else:
            conditions += [(f, f"{f} = {level}", None, apps[f] == level) for level in apps[f].dropna().unique()]
    bad = apps.creditability == 1
    for i, (f, name, edge, rows) in enumerate(conditions):
        yield (name, edge, "", None), rows, bad
        for g, other, other_edge, more in conditions[i + 1:]:
            if f != g:
                yield (name, edge, other, other_edge), rows & more, bad


@pytest.mark.parametrize("most_columns", [512, 75])
def test_rules_match_comparing_all_conditions(spark, folder, apps, most_columns):
    rows = S.load_applications(spark, folder)
    found = mine_rules(rows, S.NUMERIC, S.CATEGORICAL, S.LABEL, S.ID, most_columns).collect()
    want = {rule: (int(rows.sum()), int((rows & bad).sum())) for rule, rows, bad in plain_rules(apps) if rows.any()}
    assert len(found) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in found} == want


def test_rule_rates(spark, folder, apps):
    for r in screening.rule_mining(spark, folder).where("hits > 2000").collect():
        assert r.bad_rate == r.bads / r.hits and r.lift == pytest.approx(r.bad_rate / apps.creditability.mean())


def test_screening_matches_plain_statistics(spark, folder, apps):
    got = {r.feature: r for r in screening.feature_screening(spark, folder).collect()}
    bad, base = apps.creditability == 1, apps.index < 500

    def divergence(bins, side):
        p, q = [bins[s].value_counts(normalize=True) for s in (side, ~side)]
        return sum((p[b] - q[b]) * math.log(p[b] / q[b]) for b in set(p.index) & set(q.index))

    for f in S.NUMERIC + S.CATEGORICAL:
        bins = apps[f].astype(object).where(apps[f].notna(), "missing value")
        if f in S.NUMERIC:
            edges = np.unique(np.quantile(apps[f].dropna().astype(float), np.arange(1, 6) / 6))
            bins = pd.Series(np.where(apps[f].isna(), -1, np.searchsorted(edges, apps[f].astype(float).fillna(0), side="right")))
        rates = apps.creditability.groupby([bins, apps.month]).mean()
        variation = rates.groupby(level=1).rank().groupby(level=0).std().mean()
        r = got[f]
        assert (r.iv, r.psi, r.variation) == pytest.approx((divergence(bins, bad), divergence(bins, ~base), variation))
        assert r.keep == (r.iv > 0.1 and r.psi < 0.1 and r.variation < 0.8)
    assert len(got) == 13
