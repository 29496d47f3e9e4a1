"""Labelled documents, held-out folds and calibration, shared by the classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.llm.tables import map_batches, text_runs

# From a text column to one number from 0 to 1 a text.
Scorer = Callable[[pa.Array], np.ndarray]


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its doc_id as text, modulo ``folds``. Null for a null doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``rows`` with their 0/1 ``label`` as column ``label``, for a sample of about ``most`` labelled documents at most.

    Fold ``held_out`` is left out. The sample goes by a hash of doc_id, so it is the same in every run. Labels that
    are null, or that disagree for one doc_id, are not used.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & (fold(folds) != held_out) & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_high"))
        .where("label = _high")
        .drop("_high")
    )
    share = min(1.0, most / max(1, known.count()))
    # About ``most`` rows of two numbers: small enough to send to every task.
    return rows.join(F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))), "doc_id")


class IsotonicCurve:
    """A non-decreasing map from raw scores to the share of label 1, fitted by pooling adjacent violators."""

    def __init__(self, scores: np.ndarray, positives: np.ndarray, totals: np.ndarray):
        blocks: list[list[float]] = []  # mean score, positives, total
        for i in np.argsort(scores, kind="stable"):
            blocks.append([float(scores[i]), float(positives[i]), float(totals[i])])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
                score, yes, total = blocks.pop()
                last = blocks[-1]
                last[0] = (last[0] * last[2] + score * total) / (last[2] + total)
                last[1] += yes
                last[2] += total
        self.x = np.array([b[0] for b in blocks] or [0.0])
        self.y = np.array([b[1] / b[2] for b in blocks] or [0.5])

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.x, self.y)


def fit_curve(scored: DataFrame) -> IsotonicCurve:
    """The curve for (raw, label) rows. Scores are rounded to thousandths, so few rows reach the driver."""
    rows = scored.groupBy(F.round("raw", 3).alias("raw")).agg(F.sum("label").alias("yes"), F.count("*").alias("n")).collect()
    return IsotonicCurve(*(np.array([row[i] for row in rows], np.float64) for i in range(3)))


def predictions(docs: DataFrame, scorer: Scorer, folds: int, held_out: int) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(score_runs(batch.column(1), scorer))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), score, f"doc_id {kind}, score double").select(
        "doc_id",
        F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def rows_by_score(docs: DataFrame, scorer: Scorer, low: float, high: float) -> DataFrame:
    """The rows of ``docs`` whose text scores in [low, high), with all their columns."""
    text = docs.columns.index("text")

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = score_runs(batch.column(text), scorer)
        return batch.filter(pa.array((scores >= low) & (scores < high)))

    return map_batches(docs, keep, docs.schema)


def score_runs(texts: pa.Array, scorer: Scorer) -> np.ndarray:
    """Scores of a text column, a bounded run of texts at a time."""
    return np.concatenate([scorer(texts[start:stop]) for start, stop in text_runs(texts, 1_000_000)])
