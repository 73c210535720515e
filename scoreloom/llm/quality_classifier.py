"""Quality classifier: Gaussian-kernel ridge regression on document statistics.

Random Fourier features stand in for the kernel. Tasks sum the normal equations
over their rows, the sums meet in a few more tasks, and only the total (its size
fixed by the number of features) is solved on the driver. An isotonic fit on
documents left out of the regression turns scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table

FEATURES = 300
RIDGE = 1e-3
BANDWIDTH = 3.0
SEED = 7

# Documents with crc32(doc_id) mod FOLDS = HELD_OUT are never learned from, those
# with CALIBRATION only set the probabilities.
FOLDS, HELD_OUT, CALIBRATION = 5, 0, 1

# Score steps over which probabilities are fitted.
STEPS = 500

# Partial sums that reach the driver.
PARTIAL_SUMS = 16

ACCEPT = 0.3

STATISTICS = ["log_words", "capitals", "digits", "spaces", "sentence_marks", "other_marks", "non_ascii", "word_length",
              "distinct_words", "lines", "repeated_lines", "capital_words"]

CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "spaces": b" \t\r\n\v\f",
           "sentence_marks": b".,!?", "other_marks": b"#*$%&<>@/\\_=+-~^(){}[]|:;\"'`"}
IN_CLASS = np.array([[c in members for c in range(256)] for members in CLASSES.values()], float).T


def statistics(text: bytes) -> list[float]:
    """Numbers that describe a text, in the order of STATISTICS."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    bytes_seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [float(np.log1p(len(words))), *np.sqrt(bytes_seen @ IN_CLASS / size).tolist(),
            float(bytes_seen[128:].sum()) / size, min(len(text) / n, 100.0) / 10, len(set(words)) / n,
            len(lines) / n, 1 - len(set(lines)) / max(len(lines), 1),
            (sum(map(bytes.isupper, words)) / n) ** 0.5]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats: array<double>) of every row; a null text counts as empty."""
    def compute(batches):
        for batch in batches:
            stats = [statistics(text or b"") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))],
                                             ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        compute, "doc_id long, stats array<double>")


@dataclass
class Model:
    """A fitted classifier; all its parts have a size fixed by the number of features and steps."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -5, 5)
        waves = np.cos(scaled @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.chances)


def _stats(batch) -> np.ndarray:
    return np.array(batch.column("stats").to_pylist(), float).reshape(-1, len(STATISTICS))


def _normal_equations(rated: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    width = len(model.shifts) + 1

    def multiply(batches):
        total = np.zeros((width, width + 1))
        for batch in batches:
            x, y = model.features(_stats(batch)), np.array(batch.column("quality").to_pylist(), float)
            total += x.T @ np.hstack([x, y[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def add(batches):
        total = np.zeros(width * (width + 1))
        for batch in batches:
            for part in batch.column(0).to_pylist():
                total += np.frombuffer(part)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rated.mapInArrow(multiply, "total binary").repartition(PARTIAL_SUMS).mapInArrow(add, "total binary")
    total = sum(np.frombuffer(row.total) for row in parts.toLocalIterator()).reshape(width, width + 1)
    return total[:, :-1], total[:, -1]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing sequence closest to ``values``, by pooling neighbours that are out of order."""
    pools = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, count = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += count
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _calibrate(rated: DataFrame, model: Model) -> None:
    """Set the model's probabilities from the share of good documents in each step of the raw score."""
    def steps(batches):
        for batch in batches:
            raw = np.clip(model.raw(_stats(batch)), -1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.round(raw * STEPS).astype(np.int64)), batch.column("quality")], ["step", "quality"])

    shares = (rated.mapInArrow(steps, "step long, quality int").groupBy("step")
              .agg(F.avg("quality").alias("share"), F.count("*").alias("n")).orderBy("step").collect())
    if shares:
        model.steps = np.array([row.step for row in shares]) / STEPS
        model.chances = isotonic(np.array([row.share for row in shares]), np.array([row.n for row in shares], float))


def _fold():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS


def fit(described: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``described`` (doc_id, stats) rows that have a label and aren't held out.

    Repeated labels of a document count as good if one of them is. With no labels
    at all every score is one half.
    """
    rated = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    rated = cut_lineage(described.filter(_fold() != HELD_OUT).join(rated, "doc_id"))
    learned = rated.filter(_fold() != CALIBRATION)
    width = range(len(STATISTICS))
    moments = learned.select(*[F.avg(F.get("stats", F.lit(i))).alias(f"m{i}") for i in width],
                             *[F.stddev_pop(F.get("stats", F.lit(i))).alias(f"s{i}") for i in width]).first()
    random = np.random.default_rng(SEED)
    model = Model(mean=np.array([moments[f"m{i}"] or 0 for i in width], float),
                  spread=np.array([moments[f"s{i}"] or 1 for i in width], float),
                  waves=random.normal(size=(len(STATISTICS), FEATURES)) / BANDWIDTH,
                  shifts=random.uniform(0, 2 * np.pi, FEATURES), weights=np.zeros(FEATURES + 1),
                  steps=np.array([0.0]), chances=np.array([0.5]))
    if moments["m0"] is not None:
        gram, target = _normal_equations(learned, model)
        model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] / FEATURES * np.eye(len(gram)), target)
        _calibrate(rated.filter(_fold() == CALIBRATION), model)
    return model


def score_documents(described: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``described``."""
    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_stats(batch)))],
                                             ["doc_id", "score"])

    scored = described.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", (_fold() == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    described = cut_lineage(document_statistics(read_table(spark, folder, "documents")))
    return score_documents(described, fit(described, read_table(spark, folder, "labels")))
