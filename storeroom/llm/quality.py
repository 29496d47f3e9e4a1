"""Text quality from statistics of the whole text.

Random Fourier features of the statistics approximate a Gaussian kernel. Every
partition sums its share of the normal equations, the driver solves them (ridge
regression), and isotonic calibration turns raw scores into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.labels import Scorer, fit_curve, labelled_sample, predictions
from storeroom.llm.tables import map_batches, read_corpus, stored, text_runs
from storeroom.llm.words import join_words, segment_reduce, utf8_column, word_hashes

FEATURES = 256
PARTS = 8  # partitions that sum normal equations; each sends FEATURES squared numbers to the driver
MOST_LABELLED = 200_000
CLASSES = [range(65, 91), range(97, 123), range(48, 58), (10,), (9, 32), range(128, 256), (124,), (33, 35, 36, 37, 38, 42)]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers a text: size, shares of kinds of bytes, word lengths and repetition. All 0 for an empty text."""
    data, bounds = utf8_column(texts)
    size = np.diff(bounds)
    columns = [np.log1p(size)]
    for kind in CLASSES:
        member = np.zeros(256, np.int32)
        member[list(kind)] = 1
        columns.append(segment_reduce(np.add, member[data], bounds, 0) / np.maximum(size, 1))
    words, offsets = word_hashes(texts)
    n = np.diff(offsets)
    columns.append(size / np.maximum(n, 1))
    for length in (1, 3):
        runs, ends = join_words(words, offsets, length)
        rows = np.repeat(np.arange(len(texts)), np.diff(ends))
        order = np.lexsort((runs, rows))
        runs, rows = runs[order], rows[order]
        again = np.flatnonzero((runs[1:] == runs[:-1]) & (rows[1:] == rows[:-1]))
        columns.append(np.bincount(rows[again], minlength=len(texts)) / np.maximum(np.diff(ends), 1))
    return np.minimum(np.stack(columns, axis=1), 100.0)


class KernelRidge:
    """Ridge regression on random Fourier features of standardised statistics."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, width: float = 3.0, seed: int = 5):
        random = np.random.default_rng(seed)
        self.centre, self.spread = centre, np.where(spread > 0, spread, 1.0)
        self.directions = random.normal(0, 1 / width, (len(centre), FEATURES - 1))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES - 1)
        self.weights = np.zeros(FEATURES)

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random features and a constant."""
        scaled = np.clip((stats - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def solve(self, gram: np.ndarray, target: np.ndarray, penalty: float = 1e-3) -> None:
        """Fit from the summed normal equations."""
        scale = max(1.0, gram[-1, -1])
        self.weights = np.linalg.solve(gram + penalty * scale * np.eye(FEATURES) / FEATURES, target)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        """Scores before calibration."""
        return self.features(stats) @ self.weights


def stats_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def fit(sample: DataFrame) -> KernelRidge:
    """Fit to (stats, label) rows."""
    size = 3 + len(CLASSES) + 1
    columns = [F.avg(F.col("stats")[i]) for i in range(size)] + [F.stddev_pop(F.col("stats")[i]) for i in range(size)]
    moments = np.array([value or 0.0 for value in sample.agg(*columns).first()])
    model = KernelRidge(moments[:size], moments[size:])

    def sums(batches):
        gram, target = np.zeros((FEATURES, FEATURES)), np.zeros(FEATURES)
        for batch in batches:
            features = model.features(stats_matrix(batch.column(0)))
            gram += features.T @ features
            target += features.T @ np.asarray(batch.column(1), np.float64)
        yield pa.record_batch([pa.array([gram.tobytes()]), pa.array([target.tobytes()])], names=["gram", "target"])

    parts = sample.select("stats", "label").repartition(PARTS).mapInArrow(sums, "gram binary, target binary").collect()
    gram = sum((np.frombuffer(p.gram).reshape(FEATURES, FEATURES) for p in parts), np.zeros((FEATURES, FEATURES)))
    model.solve(gram, sum((np.frombuffer(p.target) for p in parts), np.zeros(FEATURES)))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, most: int = MOST_LABELLED) -> Scorer:
    """A function from texts to the chance that their quality label is 1.

    Fits on up to ``most`` labelled documents outside fold ``held_out``, a fifth of them kept for calibration.
    Without any such labels every score is 0.5.
    """
    texts = labelled_sample(docs.select("doc_id", "text"), labels, "quality", folds, held_out, most)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.concatenate([statistics(batch.column(2)[start:stop]) for start, stop in text_runs(batch.column(2))])
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(list(rows))], names=["part", "label", "stats"])

    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5)).alias("part")
    rows = texts.select(part, F.col("label").cast("long").alias("label"), "text")
    sample = stored(map_batches(rows, measure, "part long, label long, stats array<double>"), "labelled-statistics")
    model = fit(sample.where("part > 0"))

    def raw(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([pa.array(model.raw(stats_matrix(batch.column(0)))), batch.column(1)], names=["raw", "label"])

    curve = fit_curve(map_batches(sample.where("part = 0").select("stats", "label"), raw, "raw double, label long"))
    return lambda texts: curve(model.raw(statistics(texts)))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``; ``score`` is the chance that its quality label is 1.

    Labels are learned outside fold ``held_out`` only. Null texts count as empty and are scored too. Repeated rows
    stay repeated.
    """
    return predictions(docs, fit_quality(docs, labels, folds, held_out), folds, held_out)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))
