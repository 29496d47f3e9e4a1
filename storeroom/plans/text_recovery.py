"""Recovering text whose bytes were written in one of several ways that nobody recorded."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.text import as_text_bytes, is_ascii, is_valid_utf8
from storeroom.operators.text_model import TextModel, learn_text_model
from storeroom.sources.tables import read_table

UTF8, CUT, TWICE = "utf-8", "utf-8 cut", "utf-8 twice"
LEGACY = ("iso-8859-1", "windows-1253", "shift_jis")  # of equally likely ones the first counts


def written_once(text: str) -> str | None:
    """The text of which ``text`` is the UTF-8 form misread as ISO-8859-1; None if it is none."""
    try:
        return text.encode("iso-8859-1").decode("utf-8")
    except UnicodeError:
        return None


def without_cut_character(content: bytes) -> tuple[str, int, int] | None:
    """(text, first, last): valid UTF-8 without the begun character at its end, and the characters that may have been begun."""
    at = next((len(content) - n for n in (1, 2, 3) if n <= len(content) and content[-n] >= 0xC2), None)
    if at is None:
        return None
    begun, lead = content[at:], content[at]
    size = 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
    if lead > 0xF4 or len(begun) >= size:
        return None
    lowest = {0xE0: 0xA0, 0xF0: 0x90}.get(lead, 0x80) if len(begun) == 1 else 0x80
    highest = {0xED: 0x9F, 0xF4: 0x8F}.get(lead, 0xBF) if len(begun) == 1 else 0xBF
    missing = size - len(begun) - 1
    try:
        first, last = ((begun + bytes([edge]) + bytes([fill]) * missing).decode("utf-8") for edge, fill in ((lowest, 0x80), (highest, 0xBF)))
        return content[:at].decode("utf-8"), ord(first), ord(last)
    except UnicodeDecodeError:
        return None


def likeliest_text(content: bytes, model: TextModel) -> tuple[str, str]:
    """(text, source) of non-ASCII bytes. Only ways that give the same bytes back are considered."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        pass
    else:
        once = written_once(text)
        return (once, TWICE) if once is not None and model.score(once) > model.score(text) else (text, UTF8)
    found = []
    cut = without_cut_character(content)
    if cut:
        text, first, last = cut
        found.append((model.score(text) + model.score_next(text, first, last), text, CUT))
    for charset in LEGACY:
        try:
            text = content.decode(charset)
            if text.encode(charset) == content:
                found.append((model.score(text), text, charset))
        except UnicodeError:
            continue
    _, text, source = max(found, key=lambda one: one[0])
    return text, source


def clean_text(content: Column) -> Column:
    """Content that is UTF-8 and can't have been encoded twice; NULL for all other."""
    text = as_text_bytes(content)
    misread = F.encode(F.when(~text.rlike(r"[^\x{0000}-\x{00FF}]"), text), "ISO-8859-1")
    twice = ~is_ascii(content) & F.coalesce(is_valid_utf8(misread), F.lit(False))
    return F.when(is_valid_utf8(content) & ~twice, text)


def recover_ticket_text(tickets: DataFrame) -> DataFrame:
    """(id, text, source): the likeliest original text of every ticket and the way it was written.

    Ways are 'utf-8', 'utf-8 cut' (within the last character, which ``text`` lacks), 'utf-8 twice' (misread as ISO-8859-1 and
    encoded again), 'iso-8859-1', 'windows-1253' and 'shift_jis'. What is likely is learned from the tickets that are
    clean UTF-8. Written in the way of ``source``, ``text`` gives the stored bytes back. Valid UTF-8 is never taken for
    another charset. NULL content has neither text nor source. ASCII content doesn't leave the JVM.
    """
    content = F.col("content")
    model = tickets.sparkSession.sparkContext.broadcast(learn_text_model(tickets, F.when(is_valid_utf8(content), clean_text(content))))

    @F.pandas_udf("text string, source string")
    def recover(values: pd.Series) -> pd.DataFrame:
        found = [(None, None) if value is None else likeliest_text(bytes(value), model.value) for value in values]
        return pd.DataFrame(found, columns=["text", "source"])

    plain = F.coalesce(is_ascii(content), F.lit(True))
    as_it_is = F.struct(as_text_bytes(content).alias("text"), F.when(content.isNotNull(), F.lit(UTF8)).alias("source"))
    found = tickets.select("id", plain.alias("plain"), as_it_is.alias("as_it_is"), recover(F.when(~plain, content)).alias("recovered"))
    return found.select("id", F.when(F.col("plain"), F.col("as_it_is")).otherwise(F.col("recovered")).alias("r")).select("id", "r.text", "r.source")


def recover_ticket_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Recover the text of all stored tickets. Reads the tables under ``root``."""
    return recover_ticket_text(read_table(spark, root, "tickets"))
