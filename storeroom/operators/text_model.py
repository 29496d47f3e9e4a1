"""How likely a text is, as far as its letters and scripts go, learned from texts known to be right.

The chance of a character is that of its kind after the kind before it, times its own among its kind. Kinds are ranges of
Unicode, so text read in a wrong charset stands out: it mixes scripts within words or is full of symbols.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNICODE = 0x110000
# First code points of the kinds: control characters, space and signs, digits, capital and small letters of ASCII,
# control characters and signs of Latin-1, its capital and small letters, more Latin, Greek, Cyrillic and what lies between,
# punctuation and symbols, Japanese punctuation, Hiragana, Katakana, ideographs, what lies between, wide forms, narrow Katakana, rest.
KINDS = np.array([
    0x00, 0x20, 0x30, 0x3A, 0x41, 0x5B, 0x61, 0x7B, 0x7F, 0xA0, 0xC0, 0xDF, 0x100, 0x370, 0x386, 0x3AC, 0x3CF, 0x400, 0x530,
    0x2000, 0x2100, 0x3000, 0x3040, 0x30A0, 0x3100, 0x4E00, 0xA000, 0xFF00, 0xFF61, 0xFFA0,
])  # fmt: off
STARTS_AFTER = int(np.searchsorted(KINDS, 0x20, "right") - 1)  # a text begins as if after a space
TEXTS_AT_ONCE = 200


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def kinds_of(points: np.ndarray) -> np.ndarray:
    return np.searchsorted(KINDS, points, "right") - 1


class TextModel:
    """Logarithms of the chances of all characters and of all successions of kinds."""

    def __init__(self, characters: dict[int, int], successions: dict[int, int]):
        size = len(KINDS)
        counts = np.full(UNICODE, 0.05)
        counts[list(characters)] += list(characters.values())
        kinds = kinds_of(np.arange(UNICODE))
        self.characters = np.log(counts / np.bincount(kinds, counts)[kinds]).astype(np.float32)
        table = np.full(size * size, 0.05)
        table[list(successions)] += list(successions.values())
        table = table.reshape(size, size)
        self.successions = np.log(table / table.sum(axis=1, keepdims=True))

    def score(self, text: str) -> float:
        """The logarithm of the chance of ``text``."""
        points = code_points(text)
        kinds = kinds_of(points)
        before = np.concatenate([[STARTS_AFTER], kinds[:-1]])[: len(kinds)]
        return float(self.characters[points].sum(dtype=np.float64) + self.successions[before, kinds].sum())

    def score_next(self, text: str, first: int, last: int) -> float:
        """The logarithm of the chance that a character from ``first`` to ``last`` follows ``text``."""
        points = np.arange(first, last + 1)
        before = int(kinds_of(code_points(text[-1:]))[0]) if text else STARTS_AFTER
        return float(np.logaddexp.reduce(self.characters[points] + self.successions[before, kinds_of(points)]))


def learn_text_model(df: DataFrame, text: Column) -> TextModel:
    """The model of all non-NULL values of ``text``. The driver gets one number per character in use, so at most as many as Unicode has."""

    def count(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                points = code_points(" ".join(texts[start : start + TEXTS_AT_ONCE]))
                kinds = kinds_of(points)
                for what, values in enumerate((points, kinds[:-1] * len(KINDS) + kinds[1:])):
                    found, n = np.unique(values, return_counts=True)
                    yield pa.record_batch([pa.array(np.full(len(found), what)), pa.array(found), pa.array(n)], names=["what", "value", "n"])

    counted = df.select(text.alias("text")).where("text IS NOT NULL").mapInArrow(count, "what long, value long, n long")
    tables: tuple[dict, dict] = ({}, {})
    for row in counted.groupBy("what", "value").agg(F.sum("n").alias("n")).collect():
        tables[row["what"]][row["value"]] = row["n"]
    return TextModel(*tables)
