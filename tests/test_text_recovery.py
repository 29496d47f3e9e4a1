"""Recovered text of tickets written in known ways. Damaged texts are made by the tests from stored ones."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from storeroom.plans.text_recovery import clean_text, recover_ticket_text, without_cut_character
from storeroom.sources.tables import read_table

WAYS = {
    "utf-8": lambda text: text.encode(),
    "utf-8 cut": lambda text: text.encode()[:-1],
    "utf-8 twice": lambda text: text.encode().decode("iso-8859-1").encode(),
    "iso-8859-1": lambda text: text.encode("iso-8859-1"),
    "windows-1253": lambda text: text.encode("windows-1253"),
    "shift_jis": lambda text: text.encode("shift_jis"),
}


def written(text, way):
    """Bytes and the text to be found in them; None where the way can't write this text."""
    if way == "utf-8 cut":
        text = text.rstrip("".join(map(chr, range(128))))
        return (WAYS[way](text), text[:-1]) if len(text) >= 20 else None
    try:
        content = WAYS[way](text)
        return (content, text) if way.startswith("utf") or content.decode(way) == text else None
    except UnicodeEncodeError:
        return None


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_texts_written_in_known_ways_are_recovered(spark, data_dir, root_name):
    tickets = read_table(spark, f"{data_dir}/{root_name}", "tickets")
    texts = tickets.select(clean_text(F.col("content")).alias("text")).distinct().where("text IS NOT NULL").collect()
    texts = sorted(row.text for row in texts if len(row.text) >= 20 and any(c.isalpha() and c > "\x7f" for c in row.text))[:1500]
    rows, expected = [], {}
    for way in WAYS:
        for text in texts:
            made = written(text, way)
            if made:
                expected[10**9 + len(rows)] = (way, made[1])
                rows.append((10**9 + len(rows), made[0]))
    made = spark.createDataFrame(rows, "id long, content binary")
    found = recover_ticket_text(tickets.select("id", "content").unionByName(made).repartition(8)).where("id >= 1000000000").collect()
    right, total = Counter(), Counter(way for way, _ in expected.values())
    for row in found:
        right[expected[row.id][0]] += (row.source, row.text) == expected[row.id]
    assert len(found) == len(rows) and set(total) == set(WAYS)
    assert {way: n for way, n in total.items() if right[way] < (0.999 if way == "utf-8" else 0.95) * n} == {}, (right, total)


def test_written_again_the_text_gives_the_content_back(spark, odd):
    tickets = read_table(spark, odd, "tickets").select("id", "content").distinct()
    rows = recover_ticket_text(tickets).join(tickets, "id").collect()
    for row in rows:
        if row.content is None:
            assert row.text is None and row.source is None
            continue
        content = bytes(row.content)
        try:
            content.decode()
            assert row.source in ("utf-8", "utf-8 twice")
        except UnicodeDecodeError:
            assert row.source in ("utf-8 cut", "iso-8859-1", "windows-1253", "shift_jis")
        if row.source == "utf-8 cut":
            assert content.startswith(row.text.encode()) and 0 < len(content) - len(row.text.encode()) < 4
        elif content.isascii():
            assert (row.source, row.text) == ("utf-8", content.decode())


def test_begun_characters():
    assert without_cut_character("aé".encode()[:-1]) == ("a", 0xC0, 0xFF)
    assert without_cut_character("ab領".encode()[:-2]) == ("ab", 0x9000, 0x9FFF)
    assert without_cut_character("ab領".encode()[:-1]) == ("ab", 0x9800, 0x983F)
    assert without_cut_character("x😀".encode()[:-3])[0] == "x"
    assert without_cut_character("aé".encode()) is None
    assert without_cut_character(b"\xe9t\xe9 caf\xc3") is None
    assert without_cut_character(b"\x80\x80\x80\x80") is None
    assert without_cut_character(b"") is None


def test_no_tickets(spark):
    assert recover_ticket_text(spark.createDataFrame([], "id long, content binary")).count() == 0
