"""Held-out accuracy of the classifiers. Texts and the stand-ins for insults are made up for the tests."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from storeroom.llm.quality import score_quality
from storeroom.llm.toxicity import DECAY, LONGEST, REACH, Landmarks, letters, score_toxicity, spell

RANDOM = random.Random(9)
SYLLABLES = ["an", "the", "re", "ing", "or", "ed", "st", "ou", "ly", "ti"]
INSULTS = ["zorkblat", "quixnarf", "vumpgrik"]


def sentence(words: int) -> list[str]:
    return ["".join(RANDOM.choices(SYLLABLES, k=RANDOM.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def tables(spark):
    docs, labels = [], []
    for i in range(900):
        words = sentence(RANDOM.randint(30, 200))
        good, toxic = i % 4 != 0, i % 5 == 0
        if toxic:
            insult = RANDOM.choice(INSULTS)
            words[RANDOM.randrange(len(words))] = insult if i % 10 else insult[:3] + "-" + insult[3:]
        if not good:
            words = [word.upper() + "!!" for word in words[:15]] * 5 + words
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, int(good), int(toxic)))
    docs += [(2000, None, "x"), (2001, "", "x"), (None, "no id", "x"), docs[1]]
    labels += [(5000, 1, 1), (None, 0, 1), (2000, None, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_documents_are_told_apart(tables, score, label):
    docs, labels = tables
    rows = score(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows)
    truth = {row.doc_id: row[label] for row in labels.collect() if row.doc_id is not None}
    held = [row for row in rows if row.held_out and truth.get(row.doc_id) is not None]
    assert len(held) > 100
    assert sum(row.predicted == truth[row.doc_id] for row in held) >= 0.95 * len(held)


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_empty_tables(tables, score):
    docs, labels = tables
    assert score(docs.limit(0), labels).count() == 0
    assert score(docs.limit(5), labels.limit(0)).count() == 5


def kernel(left: str, right: str) -> float:
    """The subsequence kernel of two words, pair by pair of their subsequences."""

    def found(word: str) -> list[tuple[str, float]]:
        places = itertools.combinations(range(len(word)), 3)
        return [("".join(word[i] for i in at), DECAY ** (at[2] - at[0] - 2)) for at in places if at[2] - at[0] <= REACH]

    def product(a: str, b: str) -> float:
        return sum(x * y for one, x in found(a) for two, y in found(b) if one == two)

    def length(word: str) -> float:
        return (1 + sum(x * x for _, x in found(word))) ** 0.5

    return product(left, right) / length(left) / length(right)


def test_features_give_the_subsequence_kernel():
    words = ["zorkblat", "zorrkxblat", "banana", "thing", "there", "at", "quixnarf"]
    codes, word, first = letters(pa.array([" ".join(words)]))
    spelled = spell(codes, word, np.arange(first[-1]))
    features = Landmarks(spelled).features(spelled)[:, :-1]
    expected = [[kernel(a, b) for b in words] for a in words]
    assert np.allclose(features @ features.T, expected, atol=1e-3)


def test_words_are_split_into_letters():
    texts = pa.array(["i d i o t, you 2", None, "", "12 !", "ΑΒΓ αβγ", "x" * (2 * LONGEST + 1)])
    codes, word, first = letters(texts)
    spelled = spell(codes, word, np.arange(first[-1]))
    assert [chr(96 + c) for c in spelled[0]] == list("idiot") and len(spelled[1]) == 3
    assert list(np.diff(first)) == [2, 0, 0, 0, 2, 3]
    assert spelled[2] == spelled[3]
    assert [len(part) for part in spelled[4:]] == [LONGEST, LONGEST, 1]


def test_insult_in_a_very_long_text(tables):
    docs, labels = tables
    long = " ".join(sentence(100_000))
    rows = docs.sparkSession.createDataFrame([(9000, long, "x"), (9001, f"{long} z-o-r-k-blat {long}", "x")], docs.schema)
    scored = {row.doc_id: row.predicted for row in score_toxicity(docs.union(rows), labels).where("doc_id >= 9000").collect()}
    assert scored == {9000: 0, 9001: 1}
