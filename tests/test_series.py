import os

import numpy as np
import pytest


# Small hand-made series: a long one, a constant one, a single point, ties.
SERIES = {
    1: [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0, 9.0, 7.0, 9.0, 3.0, 2.0, 3.0, 8.0, 4.0, 6.0, 2.0, 6.0],
    2: [7.0, 7.0, 7.0, 7.0],
    3: [42.0],
    4: [0.0, 1.0, 0.0, 1.0, 1.0, 0.0, -2.5],
}


def _by_uid(df):
    return {r.uid: r for r in df.collect()}


def _eq(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_spectrum_equals_numpy_for_short_and_long_series(spark):
    from scoreloom.operators.spectrum import spectrum
    rng = np.random.default_rng(1)
    series = {uid: rng.normal(size=n) for uid, n in enumerate([1, 2, 3, 20, 64, 65, 301])}
    rows = [(uid, "v", len(x), pos, float(v)) for uid, x in series.items() for pos, v in enumerate(x)]
    table = spark.createDataFrame(rows, "uid long, variable string, n long, pos long, x double")
    for longest in (1000, 19):  # all in one task; the last four split over tasks
        found = {(r.uid, r.k): complex(r.re, r.im) for r in spectrum(table, ["uid", "variable"], longest).collect()}
        want = {(uid, k): v for uid, x in series.items() for k, v in enumerate(np.fft.rfft(x))}
        assert found.keys() == want.keys()
        assert all(abs(found[key] - want[key]) < 1e-9 for key in want)


def test_spectrum_of_series_that_go_on_in_the_next_batch(spark):
    from scoreloom.operators.spectrum import spectrum
    rng = np.random.default_rng(3)
    series = {(uid, v): rng.normal(size=n) for uid, n in ((1, 25), (2, 1), (3, 10), (4, 31), (5, 2)) for v in "ab"}
    rows = [(*key, len(x), pos, float(v)) for key, x in series.items() for pos, v in enumerate(x)]
    table = spark.createDataFrame(rows, "uid long, variable string, n long, pos long, x double").coalesce(1)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 10)
    try:
        found = {(r.uid, r.variable, r.k): complex(r.re, r.im) for r in spectrum(table, ["uid", "variable"]).collect()}
    finally:
        spark.conf.set(size, before)
    assert found == {(*key, k): pytest.approx(v) for key, x in series.items() for k, v in enumerate(np.fft.rfft(x))}
