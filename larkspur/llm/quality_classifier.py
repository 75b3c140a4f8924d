"""Score document quality with Naive Bayes support vectors.

Features are indicators of hashed n-grams: which byte 4-grams a text has, and
which steps of repetition it reaches. Each indicator is scaled by the log ratio
of its smoothed frequency in good and in bad documents; on the scaled vectors a
linear model with hinge loss is fitted by dual coordinate descent. A logistic
curve fitted on held-back rows turns the margin into a score between 0 and 1.

The model is fitted in one task on at most ``SAMPLE_ROWS`` labelled documents,
those whose doc_id has the smallest hash. Every document is scored in whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.quality_rules import gram_buckets, repeated_words
from larkspur.llm.words import flat_bytes, slices, words

SAMPLE_ROWS = 10_000
GRAM_BITS = 16
REPEAT_STEPS = 10
FEATURES = (1 << GRAM_BITS) + REPEAT_STEPS + 1
MIN_SCORE = 0.3
PASSES = 12
COST = 1.0


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct feature numbers of every text; the last one is always on."""
    data, offsets = flat_bytes(texts)
    buckets = gram_buckets(data, GRAM_BITS)
    w = words(texts)
    steps = np.ceil(REPEAT_STEPS * repeated_words(w) / np.maximum(np.diff(w.first), 1)).astype(int)
    seen = np.zeros(1 << GRAM_BITS, bool)
    for a, z, step in zip(offsets[:-1].tolist(), offsets[1:].tolist(), steps.tolist()):
        own = buckets[a:max(a, z - 3)]
        seen[own] = True
        grams = np.flatnonzero(seen)
        seen[own] = False
        yield np.concatenate([grams, (1 << GRAM_BITS) + np.arange(step), [FEATURES - 1]])


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per feature, the log ratio of its smoothed frequencies in good and bad rows."""
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Dual coordinate descent for the hinge loss on scaled indicators of unit length.

    Classes weigh the same in total. The returned weights apply to the scaled,
    normalised indicators.
    """
    sign = np.where(good, 1.0, -1.0)
    share = np.where(good, good.mean(), 1 - good.mean())
    limit = COST * 0.5 / share
    values = [scale[r] / max(np.sqrt(np.sum(scale[r] ** 2)), 1e-9) for r in rows]
    dual, weights = np.zeros(len(rows)), np.zeros(FEATURES)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope, 0.0), limit[i])  # the vectors have length 1
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by damped Newton steps with smoothed targets."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, theta = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target))
        theta = theta - np.clip(step, -2, 2)
    return max(float(theta[0]), 1e-3), float(theta[1])


@dataclass(frozen=True)
class QualityModel:
    """Weight and squared scale of each feature, and the curve from margin to score."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    offset: float

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row].sum() / max(np.sqrt(self.squares[row].sum()), 1e-9))

    def score(self, row: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(row) + self.offset, -30, 30))))


def fit_model(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit scales, weights and curve; with one class only, every score is that class's."""
    if not len(rows) or good.all() or not good.any():
        level = 0.0 if not len(rows) else 4.0 if good.all() else -4.0
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 1.0, level)

    def fitted(use: np.ndarray) -> QualityModel:
        chosen = [rows[i] for i in use]
        scale = log_count_ratios(chosen, good[use])
        return QualityModel(fit_hinge(chosen, good[use], scale) * scale, scale ** 2, 1.0, 0.0)

    back = np.arange(len(rows)) % 5 == 4
    if len(set(good[~back])) == 2 and len(set(good[back])) == 2:
        trial = fitted(np.flatnonzero(~back))
        slope, offset = fit_curve(np.array([trial.margin(rows[i]) for i in np.flatnonzero(back)]), good[back])
    else:
        slope, offset = 4.0, 0.0
    model = fitted(np.arange(len(rows)))
    return QualityModel(model.weights, model.squares, slope, offset)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, ids, good = [], [], []
    for part in slices(batches):
        rows += [r.astype(np.int32) for r in features(part.column("text"))]
        ids += part.column("doc_id").to_pylist()
        good += part.column("quality").to_pylist()
    order = np.argsort(np.array(ids, np.int64), kind="stable")  # the same model however rows arrive
    model = fit_model([rows[i] for i in order], np.array(good, bool)[order])
    yield pa.record_batch({"weights": pa.array([model.weights.astype(np.float32).tobytes()], pa.binary()),
                           "squares": pa.array([model.squares.astype(np.float32).tobytes()], pa.binary()),
                           "slope": [model.slope], "offset": [model.offset]})


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents; the rest are not read into the fit."""
    chosen = (labels.where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # At most sample_rows rows of two numbers, so this side may always be broadcast.
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    found = sample.repartition(1).mapInArrow(
        _fit, "weights binary, squares binary, slope double, offset double").first()
    if found is None:  # no labelled document
        return fit_model([], np.zeros(0, bool))
    return QualityModel(np.frombuffer(found["weights"], np.float32), np.frombuffer(found["squares"], np.float32),
                        found["slope"], found["offset"])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.3) of every document; null texts count as empty."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([model.score(r) for r in features(part.column("text"))])
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": found,
                                   "predicted": (found >= MIN_SCORE).astype(np.int32)})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scores, "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, from labels of the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return (score_documents(docs, train(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
