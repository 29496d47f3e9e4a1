"""Toxic documents by a support vector machine with a subsequence string kernel.

Two words are alike if they share subsequences of three letters, also with gaps
between them, so an insult is found with letters inserted, dropped or spaced out.
The kernel is approximated from landmark words (Nyström). Its decision function is
then a sum over a word's subsequences, looked up in one table, and a document is as
toxic as its most toxic word.

Labels belong to whole documents, so each labelled document stands for one of its
words: at first a toxic one for the word that tells it apart best and a clean one for
any word, then, pass by pass, a clean one also for the word that the machine finds most
toxic. So the number of labelled documents alone bounds the words learned from.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.labels import Scorer, fit_curve, labelled_sample, predictions, score_runs
from storeroom.llm.tables import map_batches, map_text_runs, read_corpus, stored
from storeroom.llm.words import SPACE, segment_reduce, utf8_column

SYMBOLS = 64
LONGEST = 64  # longer words are cut into words of this many letters
DECAY = 0.6
REACH = 5  # a subsequence spans at most REACH + 1 letters
STEPS = [(a, b) for a in range(1, REACH) for b in range(1, REACH + 1 - a)]
LANDMARKS = 300
MOST_LABELLED = 20_000
CODES = np.zeros(256, np.int32)
CODES[65:91] = CODES[97:123] = np.arange(1, 27)
# Letters outside ASCII go by their last bytes. Small and capital letters of Latin, Greek and Cyrillic are 32 apart.
CODES[128:192] = 27 + np.arange(64) % 32


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of a text column without anything but letters, each letter's word, and the texts' first words.

    Single letters that follow each other ("i d i o t") are one word.
    """
    data, bounds = utf8_column(texts)
    space = SPACE[data]
    start = ~space
    start[1:] &= space[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    start[heads] = ~space[heads]
    word = np.cumsum(start) - 1
    first = np.searchsorted(np.flatnonzero(start), bounds, "left")
    codes = CODES[data]
    solid = np.flatnonzero(codes)
    codes, word = codes[solid], word[solid]
    single = np.bincount(word, minlength=first[-1]) == 1
    joined = single.copy()
    joined[1:] &= single[:-1]
    joined[first[:-1][first[:-1] < len(joined)]] = False
    word = np.cumsum(~joined)[word]
    place = np.arange(len(word))
    begin = np.maximum.accumulate(np.where(np.diff(word, prepend=-1) != 0, place, 0))
    begins = (place - begin) % LONGEST == 0
    return codes, np.cumsum(begins) - 1, np.searchsorted(np.flatnonzero(begins), np.searchsorted(solid, bounds))


def spell(codes: np.ndarray, word: np.ndarray, wanted: np.ndarray) -> list[bytes]:
    """The letter codes of the ``wanted`` words."""
    starts, stops = np.searchsorted(word, wanted), np.searchsorted(word, wanted, "right")
    small = codes.astype(np.uint8)
    return [small[a:b].tobytes() for a, b in zip(starts, stops, strict=True)]


def subsequences(codes: np.ndarray, word: np.ndarray):
    """For each pair of gaps: its weight, the places where a subsequence starts, and the subsequences."""
    for a, b in STEPS:
        n = len(codes) - a - b
        if n > 0:
            at = np.flatnonzero(word[:n] == word[a + b :])
            yield DECAY ** (a + b - 2), at, (codes[at] * SYMBOLS + codes[at + a]) * SYMBOLS + codes[at + a + b]


def word_scores(codes: np.ndarray, word: np.ndarray, words: int, table: np.ndarray) -> np.ndarray:
    """The sum of ``table`` over each word's subsequences, over the length of its feature vector."""
    total, length = np.zeros(words), np.ones(words)
    for weight, at, found in subsequences(codes, word):
        total += weight * np.bincount(word[at], table[found], words)
        length += weight**2 * np.bincount(word[at], minlength=words)
    return total / np.sqrt(length)


class Landmarks:
    """Nyström features of words: their kernel with the landmark words, in axes of length 1.

    The kernel needs only subsequences that some landmark has, so those alone have a row in ``basis``.
    """

    def __init__(self, words: list[bytes]):
        codes, word = self.joined(words)
        known = np.unique(np.concatenate([[0], *(found for _, _, found in subsequences(codes, word))]))
        self.row = np.zeros(SYMBOLS**3, np.int32)
        self.row[known] = np.arange(len(known))
        vectors, length = np.zeros((len(words), len(known)), np.float32), np.ones(len(words))
        for weight, at, found in subsequences(codes, word):
            np.add.at(vectors, (word[at], self.row[found]), weight)
            length += weight**2 * np.bincount(word[at], minlength=len(words))
        vectors /= np.sqrt(length).astype(np.float32)[:, None]
        values, axes = np.linalg.eigh(vectors @ vectors.T)
        keep = values > 1e-4 * max(values.max(), 1e-9)
        self.basis = vectors.T @ (axes[:, keep] / np.sqrt(values[keep])).astype(np.float32)

    @staticmethod
    def joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
        return codes, np.repeat(np.arange(len(words)), [len(word) for word in words])

    def features(self, words: list[bytes]) -> np.ndarray:
        """One row a word, and a last column of ones."""
        out = np.zeros((len(words), self.basis.shape[1] + 1), np.float32)
        for start in range(0, len(words), 1000):  # a part of the words at a time, to keep copies small
            part = words[start : start + 1000]
            codes, word = self.joined(part)
            length = np.ones(len(part), np.float32)
            for weight, at, found in subsequences(codes, word):
                if len(at):
                    heads = np.flatnonzero(np.diff(word[at], prepend=-1))
                    out[start + word[at][heads], :-1] += weight * np.add.reduceat(self.basis[self.row[found]], heads)
                    length += weight**2 * np.bincount(word[at], minlength=len(part))
            out[start : start + len(part)] /= np.sqrt(length)[:, None]
        out[:, -1] = 1
        return out

    def table(self, weights: np.ndarray) -> np.ndarray:
        """The weight of every subsequence, for word_scores."""
        rows = self.basis @ weights.astype(np.float32)
        rows[0] = 0
        return rows[self.row]


class SubsequenceMachine:
    """Support vector machine on words (letter codes), held as one table of subsequence weights and a bias."""

    def __init__(self, insults: set[bytes], others: set[bytes], seed: int = 11):
        random = np.random.default_rng(seed)
        sides = [sorted(insults), sorted(others - insults) or [b""]]
        landmarks = Landmarks([some[i] for some in sides for i in random.permutation(len(some))[: LANDMARKS // 2]])
        counts = [len(some) for some in sides]
        cost = np.repeat([sum(counts) / (2 * n) for n in counts], counts)
        weights = self._fit(landmarks.features(sides[0] + sides[1]), np.repeat([1.0, -1.0], counts), cost)
        self.table, self.bias = landmarks.table(weights[:-1]), float(weights[-1])

    @staticmethod
    def _fit(x: np.ndarray, side: np.ndarray, cost: np.ndarray, c: float = 1.0) -> np.ndarray:
        """Minimise the squared hinge loss by Newton steps on the vectors inside the margin."""
        weights = np.zeros(x.shape[1])
        inside = np.ones(len(x), bool)
        for _ in range(30):
            left, right = np.eye(x.shape[1]), np.zeros(x.shape[1])
            for at in range(0, len(x), 2000):  # a part of the words at a time, to keep copies small
                kept = inside[at : at + 2000]
                some, factor = x[at : at + 2000][kept].astype(np.float64), c * cost[at : at + 2000][kept]
                left += (some * factor[:, None]).T @ some
                right += some.T @ (factor * side[at : at + 2000][kept])
            weights = np.linalg.solve(left, right)
            now = side * (x @ weights) < 1
            if (now == inside).all():
                break
            inside = now
        return weights

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text's most toxic word; -10 for a text without letters."""
        codes, word, first = letters(texts)
        scores = word_scores(codes, word, int(first[-1]), self.table) + self.bias
        return segment_reduce(np.maximum, scores, first, -10.0)

    def worst_words(self, texts: pa.Array) -> list[bytes]:
        """The letter codes of each text's most toxic word, for texts with letters."""
        codes, word, first = letters(texts)
        scores = word_scores(codes, word, int(first[-1]), self.table)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        worst = np.lexsort((-scores, text))[first[:-1][np.diff(first) > 0]]
        return spell(codes, word, worst)


def middle_words(texts: pa.Array) -> list[bytes]:
    """The letter codes of the word in the middle of each text, for texts with letters."""
    codes, word, first = letters(texts)
    return spell(codes, word, ((first[:-1] + first[1:]) // 2)[np.diff(first) > 0])


def score_texts(rows: DataFrame, machine: SubsequenceMachine) -> DataFrame:
    """(label, raw): the label of each row and its text's raw score."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(score_runs(batch.column(1), machine.text_scores))], names=["label", "raw"])

    kind = rows.schema["label"].dataType.simpleString()
    return map_batches(rows.select("label", "text"), score, f"label {kind}, raw double")


def chosen_words(rows: DataFrame, choose: Callable[[pa.Array], list[bytes]]) -> set[bytes]:
    """The different words that ``choose`` takes, one a text: no more than there are labelled rows, each of LONGEST letters or fewer."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([pa.array(choose(batch.column(0)), pa.binary())], names=["word"])

    return {bytes(row.word) for row in map_text_runs(rows.select("text"), run, "word binary", 0, 1_000_000).distinct().collect()}


def telling_words(sample: DataFrame) -> set[bytes]:
    """For each toxic document the word that tells it apart best, if one does."""
    pieces = F.regexp_extract_all(F.lower("text"), F.lit(rf"[^\s\p{{Punct}}]{{3,{LONGEST}}}"), F.lit(0))
    words = sample.select("label", F.xxhash64("text").alias("doc"), F.explode(F.array_distinct(pieces)).alias("word"))
    words = stored(words.distinct(), "labelled-words")
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    sizes = {row.label: row.n for row in words.groupBy("label").agg(F.countDistinct("doc").alias("n")).collect()}
    ratio = (F.col("toxic") / max(1, sizes.get(1, 0))) / ((F.col("clean") + 0.5) / max(1, sizes.get(0, 0)))
    odd = counts.where(F.col("toxic") >= 2).withColumn("ratio", ratio).where("ratio > 20")
    best = words.where("label = 1").join(odd, "word").groupBy("doc").agg(F.max_by("word", F.struct("ratio", "word")).alias("word"))
    found = [row.word for row in best.select("word").distinct().collect()]
    codes, word, first = letters(pa.array(found, pa.string()))
    return set(spell(codes, word, np.arange(first[-1])))


def fit(sample: DataFrame, passes: int = 3) -> SubsequenceMachine | None:
    """Fit to (text, label) rows; None if no word tells toxic documents apart."""
    insults = telling_words(sample)
    if not insults:
        return None
    clean = sample.where("label = 0")
    others = chosen_words(clean, middle_words)
    machine = SubsequenceMachine(insults, others)
    for _ in range(passes - 1):
        others |= chosen_words(clean, machine.worst_words)
        machine = SubsequenceMachine(insults, others)
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, most: int = MOST_LABELLED) -> Scorer:
    """A function from texts to the chance that their toxic label is 1.

    Fits on up to ``most`` labelled documents outside fold ``held_out``, a quarter of them kept for calibration.
    If those labels name no toxic document, every score is 0.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(labelled_sample(texts, labels, "toxic", folds, held_out, most), "labelled-texts")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    machine = fit(sample.where(part != 0))
    if machine is None:
        return lambda texts: np.zeros(len(texts))
    curve = fit_curve(score_texts(sample.where(part == 0), machine))
    return lambda texts: curve(machine.text_scores(texts))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``; ``score`` is the chance that its toxic label is 1.

    Labels are learned outside fold ``held_out`` only. Null texts count as empty. Repeated rows stay repeated.
    """
    return predictions(docs, fit_toxicity(docs, labels, folds, held_out), folds, held_out)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))
