"""A quality classifier on document statistics.

Random Fourier features turn a Gaussian kernel into a linear model: the tasks sum
their parts of the normal equations, and the driver solves one small system. Isotonic
regression on rows that the solution hasn't seen turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.hashed_words import SPACED_LOWER, hash_words, mix, raw_bytes, text_slices, windows, within_text

#: Bytes counted together, each as a share of the text.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?", b"|", b"#*$%&<>{}",
                b".,;:", b"\n", b" \t", bytes(range(128, 256))]
STATISTICS = len(BYTE_CLASSES) + 6
FEATURES = 384
RIDGE = 1e-3
#: Labelled rows to learn from, chosen by the hash of their id.
TRAINING_ROWS = 40_000


@dataclass
class QualityModel:
    """Standardised statistics, their random projection, the ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phase)) * np.cos(z @ self.projection + self.phase)
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; all 0 for empty ones."""
    data, offsets = raw_bytes(texts)
    size = np.diff(offsets)
    out = np.zeros((len(texts), STATISTICS))
    some = np.flatnonzero(size)
    if not len(some):
        return out
    kinds = np.full(256, len(BYTE_CLASSES), np.uint8)
    for i, members in enumerate(BYTE_CLASSES):
        kinds[list(members)] = i
    kind = kinds[data.astype(np.intp)]
    for i in range(len(BYTE_CLASSES)):
        out[some, i] = np.add.reduceat(kind == i, offsets[some], dtype=np.int64) / size[some]
    words = hash_words(texts, SPACED_LOWER)
    n, text = np.maximum(words.counts, 1), words.text_of_word()
    at = len(BYTE_CLASSES)
    out[:, at] = np.log1p(words.counts)
    out[:, at + 1] = np.log1p(size / n)
    for i, width in enumerate((1, 3)):  # distinct words, and distinct runs of three
        full = within_text(words, width)
        owner = text[: len(full)][full]
        packed = np.sort((owner.astype(np.uint64) << np.uint64(52)) | (mix(windows(words.hashes, width)[full]) >> np.uint64(12)))
        fresh = np.ones(len(packed), bool)
        fresh[1:] = packed[1:] != packed[:-1]
        total = np.bincount(owner, minlength=len(texts))
        out[:, at + 2 + i] = np.bincount((packed[fresh] >> np.uint64(52)).astype(np.int64), minlength=len(texts)) / np.maximum(total, 1)
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]))
    out[:, at + 4] = np.bincount(text[again], minlength=len(texts)) / n
    out[:, at + 5] = np.log1p(n / (1 + out[:, BYTE_CLASSES.index(b"\n")] * size))
    return out


def document_statistics(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every text: (id_col, statistics). Null texts count as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                rows = text_statistics(batch.column(1)[a:b])
                yield pa.record_batch({"id": batch.column(0)[a:b], "statistics": pa.array(list(rows))})

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        measure, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_col)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), STATISTICS)


def fit_quality_model(labelled: DataFrame, id_col: str = "doc_id", rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Learn from (id_col, statistics, label) with labels 0 and 1; None without a labelled row.

    Of more than ``rows`` labelled rows, those whose id has the smallest hash are used.
    A quarter of them is kept for the calibration.
    """
    labelled = labelled.select(F.xxhash64(id_col).alias("key"), "statistics", F.col("label").cast("double")).dropna()
    n = labelled.count()
    if not n:
        return None
    chosen = labelled.filter(F.pmod("key", F.lit(1 << 30)) < min(1.0, rows / n) * (1 << 30))
    chosen = chosen.repartition(ceil(min(n, rows) / 5000), "key").persist()
    moments = chosen.select(F.posexplode("statistics")).groupBy("pos").agg(
        F.avg("col").alias("mean"), F.stddev_pop("col").alias("scale")).orderBy("pos").toPandas()
    rng = np.random.default_rng(2)
    width = np.sqrt(STATISTICS)
    scale = moments["scale"].to_numpy()
    model = QualityModel(moments["mean"].to_numpy(), np.where(scale > 1e-9, scale, 1.0),
                         rng.normal(0, 1 / width, (STATISTICS, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.record_batch({"part": pa.array([total.tobytes()])})

    fold = F.pmod(F.shiftright("key", 32), F.lit(4))
    parts = chosen.filter(fold != 0).select("statistics", "label").mapInArrow(equations, "part binary")
    total = sum(np.frombuffer(r.part).reshape(FEATURES + 1, -1) for r in parts.toLocalIterator())
    gram, target = total[:, :-1], total[:, -1]
    model.weights = np.linalg.solve(gram + RIDGE * max(1.0, gram[-1, -1] / FEATURES) * np.eye(len(gram)), target)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"raw": model.features(_matrix(batch.column(0))) @ model.weights,
                                   "label": batch.column(1)})

    held = chosen.filter(fold == 0) if n >= 100 else chosen
    scored = held.select("statistics", "label").mapInArrow(raw, "raw double, label double")
    if scored.isEmpty():
        scored = chosen.select("statistics", "label").mapInArrow(raw, "raw double, label double")
    curve = IsotonicRegression(featuresCol="features").fit(
        scored.select(array_to_vector(F.array("raw")).alias("features"), "label"))
    model.raw, model.calibrated = curve.boundaries.toArray(), curve.predictions.toArray()
    chosen.unpersist()
    return model


def score_quality(statistics: DataFrame, model: QualityModel | None, id_col: str = "doc_id") -> DataFrame:
    """The probability that each document has label 1: (id_col, score); 0.5 without a model."""
    if model is None:
        return statistics.select(id_col, F.lit(0.5).alias("score"))
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column(0), "score": shared.value.score(_matrix(batch.column(1)))})

    kind = statistics.schema[id_col].dataType.simpleString()
    return statistics.select(id_col, "statistics").mapInArrow(score, f"id {kind}, score double").withColumnRenamed(
        "id", id_col)
