"""Training rows of scoring requests: what was known at a time, and what came after."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from oracle import duck, rows_equal
from scoreloom.operators.history import MANUAL_FEATURES, manual_features_as_of
from scoreloom.operators.known_history import features_as_known, record_spans
from scoreloom.plans import requests as R
from scoreloom.sources.orders import clean_orders

LOG = ("uid long, order_no string, create_time string, has_overdue string, overdue_days double, application_term string, "
       "application_amount string, birthday string, ingested_at timestamp")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_set_matches_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    table = R.request_training_set(spark, base)
    rows_equal(table, duck(base), R.REQUEST_TRAINING_SET_SQL)
    assert {r.label for r in table.select("label").distinct().collect()} == {None, 0, 1}


def test_features_equal_those_of_a_log_cut_at_the_time(spark):
    rng = random.Random(3)
    start = datetime.datetime(2020, 1, 1)
    at = lambda: start + datetime.timedelta(hours=rng.randrange(400))
    # Made-up log: orders corrected up to six times, with invalid times, late arrivals and repeated rows.
    log = []
    for order in range(60):
        uid = rng.choice([1, 1, 1, 2, 3])
        for arrived in {at() for _ in range(rng.randrange(1, 7))}:
            made = rng.choice([str(at()), str(at()), str(at()), "nan", None])
            log.append((uid, f"o{order}", made, rng.choice(["0", "1", ""]), rng.choice([0.0, 3.0, 40.0, None]), "3", "10",
                        rng.choice(["1990-01-09", "1985/1/3", None]), arrived))
    log += rng.sample(log, 20)
    times = sorted({at() for _ in range(25)})
    asked = [(i, uid, t) for i, (uid, t) in enumerate((u, t) for u in (1, 2, 3, 4) for t in [*times, times[0], None])]
    log = spark.createDataFrame(log, LOG)
    requests = spark.createDataFrame(asked, "request_id long, uid long, back_time timestamp")
    pick = lambda rows: {r.request_id: tuple(r[f] for f in MANUAL_FEATURES) for r in rows.collect()}
    got = pick(features_as_known(record_spans(log), requests))
    assert len(got) == len(asked) and all(got[i] == (None,) * 5 for i, uid, t in asked if t is None or uid == 4)
    for t in times[::4]:
        now = requests.where(F.col("back_time") == F.lit(t))
        want = pick(manual_features_as_of(clean_orders(log.where(F.col("ingested_at") <= F.lit(t))), now))
        assert want and {i: got[i] for i in want} == {i: pytest.approx(row) for i, row in want.items()}
