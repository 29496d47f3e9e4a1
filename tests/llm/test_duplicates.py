"""Near duplicates, repeated passages and fingerprints against brute force. All texts are made up for the tests."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeroom.llm import near_duplicates
from storeroom.llm.fingerprints import compare_with_next, edited
from storeroom.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from storeroom.llm.passages import repeated_passages, without_repeats

RANDOM = random.Random(5)


def prose(words: int) -> list[str]:
    return [f"w{RANDOM.randrange(10**6)}" for _ in range(words)]


def changed(words: list[str], edits: int) -> list[str]:
    words = list(words)
    for i in RANDOM.sample(range(len(words)), edits):
        words[i] = f"z{RANDOM.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(300), prose(60)
    texts = {1: base, **{i: changed(base, 3) for i in range(2, 40)}, 50: prose(200), 51: prose(200)}
    texts |= {60 + i: prose(80) + passage + prose(40) for i in range(5)}
    rows = [(i, " ".join(words), "clash") for i, words in texts.items()]
    rows += [(70, rows[40][1], "a"), (71, None, "b"), (72, "", "c"), (73, "two words", "d"), (74, "two words", "e")]
    rows += [rows[0], (None, "no id", "f")]
    return spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)


def test_classes_hold_copies_and_near_copies_only(docs):
    rows = {row.doc_id: row.class_id for row in near_duplicate_classes(docs).collect()}
    assert {rows[i] for i in range(1, 40)} == {1}
    assert rows[70] == rows[51] == 51
    assert rows[50] == 50
    assert rows[71] == rows[72] == 71
    assert rows[74] == 73
    assert [rows[60 + i] for i in range(5)] == [60, 61, 62, 63, 64]
    assert near_duplicate_classes(docs).count() == docs.count()


def test_one_row_of_each_class_stays(docs):
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(row.doc_id or 0 for row in kept.collect())
    assert ids == [0, 1, 50, 51, 60, 61, 62, 63, 64, 71, 73]


def test_pairs_in_a_crowd_on_one_template_are_found(spark):
    template, rows = prose(300), []
    for pair in range(150):
        both = prose(40)
        rows += [(2 * pair + i, " ".join(template + both + prose(14))) for i in range(2)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.class_id for row in found} == {i: i // 2 * 2 for i in range(300)}


def test_few_texts_are_joined_besides_those_compared(spark, monkeypatch):
    """A null id, a repeated row and empty texts stay as right as all others."""
    joined, likely = [], near_duplicates.likely_rows

    def counted(*args):
        rows = likely(*args)
        joined.extend((row.doc_id, row.text) for row in rows.collect())
        return rows

    monkeypatch.setattr(near_duplicates, "likely_rows", counted)
    rows = [(i, " ".join(prose(30))) for i in range(2000)]
    text = " ".join(prose(300))
    rows += [(None, text), (3000, text + " more"), (3000, text + " more"), (3001, None), (3002, "")]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(row.class_id) for row in found if row.doc_id is None or row.doc_id == 3000) == ["3000"] * 3
    assert {row.class_id for row in found if row.doc_id in (3001, 3002)} == {3001}
    assert {row.doc_id: row.class_id for row in found if row.doc_id in range(2000)} == {i: i for i in range(2000)}
    assert {(None, text), (3000, text + " more")} <= set(joined)
    assert len(joined) < 100


def test_likely_rows_keep_every_wanted_one(spark):
    rows = spark.range(50_000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 10 = 3")
    for total in (50_000, 1, 10**12):
        likely = near_duplicates.likely_rows(rows, wanted.select("key"), total)
        assert likely.where("id % 10 = 3").count() == 5_000
    assert near_duplicates.likely_rows(rows, wanted.select("key"), 50_000).count() < 6_000
    assert near_duplicates.likely_rows(rows, wanted.select("key").limit(0), 50_000).count() == 0


def test_weights_count_every_shingle_in_all_documents(spark, monkeypatch):
    """Also shingles that few documents have, wherever these lie."""
    monkeypatch.setattr(near_duplicates, "COUNTED_BYTES", 5_000)
    rare = prose(6)
    texts = [prose(20) + (rare if i % 100 == 0 else []) + prose(RANDOM.randrange(9)) for i in range(400)] + [[], ["one"], ["one"]]
    shingles = [{" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {""} for words in texts]
    holders = Counter(shingle for some in shingles for shingle in some)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string").repartition(7)
    rows = near_duplicates.signatures(docs, len(texts), sum(len(" ".join(words)) for words in texts)).collect()
    found = {row.doc_id: sorted(np.frombuffer(row.holders, np.int32).tolist()) for row in rows}
    assert found == {i: sorted(holders[shingle] for shingle in some) for i, some in enumerate(shingles)}
    assert found[100].count(4) == 2


def test_shingles_of_many_texts_need_little_work_space():
    texts = pa.array([" ".join(prose(600)) for _ in range(1000)] + ["", None])
    near_duplicates.text_shingles(texts[:1])  # makes the tables that stay
    tracemalloc.start()
    try:
        hashes, times, offsets = near_duplicates.text_shingles(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 6 * texts.nbytes
    assert offsets.tolist() == [*range(0, 596_001, 596), 596_000, 596_000]
    for i in (0, 500, 999):
        alone = near_duplicates.text_shingles(texts[i : i + 1])[0]
        assert (hashes[offsets[i] : offsets[i + 1]] == alone).all()
    assert (times == 1).all()


def test_passages_are_found_where_they_stand(docs):
    rows = [row for row in repeated_passages(docs).collect() if row.doc_id and 60 <= row.doc_id < 65]
    assert sorted((row.doc_id, row.start_word, row.end_word) for row in rows) == [(i, 80, 140) for i in range(61, 65)]
    assert all(60 <= row.first_doc_id < row.doc_id for row in rows)


def test_passages_around_a_frequent_line_are_found(spark):
    line = prose(42)
    rows = [(i, " ".join(prose(30) + line + prose(30))) for i in range(50)]
    for i in range(60):
        passage = prose(4) + line + prose(4)
        rows += [(100 + 2 * i + copy, " ".join(prose(20) + passage + prose(20))) for copy in range(2)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.first_doc_id) for r in found} == {(101 + 2 * i, 20, 70, 100 + 2 * i) for i in range(60)}


def test_passages_stay_in_one_document(docs):
    before = {row.doc_id: row.text for row in docs.collect()}
    after = {row.doc_id: row.text for row in without_repeats(docs).collect()}
    assert after[60] == before[60]
    assert after[50] == before[50]
    for i in range(61, 65):
        words = before[i].split()
        assert after[i].split() == words[:80] + words[140:]
    assert after[71] is None


def test_fingerprints_follow_the_overlap(docs):
    rows = compare_with_next(docs).collect()
    assert len(rows) == docs.count()
    ordered = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    following = {own[0]: edited(own[1], ordered[(i + 1) % len(ordered)][1]) for i, own in enumerate(ordered) if own[0] != 1}
    for row in rows:
        if row.doc_id in following:
            assert row.edited_sha256 == hashlib.sha256(following[row.doc_id].encode()).hexdigest()
    found = {row.doc_id: row for row in rows}
    assert found[70].fingerprint == found[51].fingerprint
    assert found[20].near_next > 0.8
    assert found[50].near_next < 0.1
    assert abs(found[50].near_edited - 0.5) < 0.12


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(empty).count() == 0
    assert repeated_passages(empty).count() == 0
    assert compare_with_next(empty).count() == 0
