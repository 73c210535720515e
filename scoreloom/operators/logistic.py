"""Logistic regression to the exact optimum, by Newton steps over partition sums.

A step needs the gradient and the second derivatives of the loss, which are
sums over rows. Every partition adds up its own rows, Spark adds up the
partitions, and the driver solves one equation with as many unknowns as there
are weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 14


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed log loss of ``rows`` (x, y) at ``weights``, intercept last, with both derivatives."""
    size = len(weights)

    def add(batches):
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                x = np.ones((part.num_rows, size))
                x[:, :-1] = part.column(0).flatten().to_numpy().reshape(part.num_rows, size - 1)
                y = part.column(1).to_numpy()
                margin = x @ weights
                p = 1 / (1 + np.exp(-margin))
                total[0] += np.logaddexp(0, margin).sum() - y @ margin
                total[1:1 + size] += x.T @ (p - y)
                total[1 + size:] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(total)], ["place", "total"])

    summed = rows.select("x", "y").mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros(1 + size + size * size)
    for place, value in summed:
        total[place] = value
    return total[0], total[1:1 + size], total[1 + size:].reshape(size, size)


def fit_logistic(rows: DataFrame, features: int, start: float = 0.0, penalty: float = 1.0,
                 tolerance: float = 1e-9, most_steps: int = 100) -> tuple[np.ndarray, float]:
    """(weights, intercept) that minimise the summed log loss plus ``penalty``/2 times the squared weights.

    ``rows`` has ``x`` (array of ``features`` doubles) and ``y`` (double, 0 or 1, both present). It is
    read once a step and should be materialised. ``start`` is the first intercept.
    """
    ridge = np.append(np.full(features, penalty), 0.0)
    weights = np.append(np.zeros(features), start)
    loss, slope, curve = _sums(rows, weights)
    for _ in range(most_steps):
        step = np.linalg.solve(curve + np.diag(ridge), slope + ridge * weights)
        if np.abs(step).max() < tolerance:
            return weights[:-1], float(weights[-1])
        before = loss + ridge @ weights ** 2 / 2
        while True:
            new = weights - step
            loss, slope, curve = _sums(rows, new)
            if loss + ridge @ new ** 2 / 2 <= before * (1 + 1e-12) or np.abs(step).max() < tolerance:
                break
            step = step / 2
        weights = new
    raise RuntimeError(f"no optimum within {most_steps} steps")
