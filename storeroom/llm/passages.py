"""Passages that repeat, exactly or nearly, in several documents.

For each of SAMPLES hash functions a text is covered by compact windows: a window
(left, at, right) stands for all passages between left and right whose smallest
shingle hash lies at ``at`` (a node of the hashes' Cartesian tree). Texts that share a
passage share windows with the same smallest hash. Where enough hash functions
agree on a pair of texts, the windows' common extent is compared word by word.

A window is linked to the first text that has its smallest hash, which may lack the
passage, as where a line of it is in many texts. So where windows repeat but no passage
was found around them, texts are also linked by hashes of whole passages of WORDS words,
and by two smallest hashes at a time.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.llm.tables import map_batches, map_text_runs, read_corpus, stored, text_runs
from storeroom.llm.words import join_words, mix, run_hashes, shingle_hashes, word_hashes

WORDS = 50  # words that a passage has at least
SHINGLE = 5
WIDTH = WORDS - SHINGLE + 1  # shingles of such a passage
SAMPLES = 4
ENOUGH = 2  # hash functions that must agree before two texts are compared
RUN_BYTES = 3_000_000  # text hashed at once
REACH = (1 << 15) - 1  # how far a window's ends are told; longer passages are pieced together from several windows
WORD = re.compile(r"[^ \t\n\r\f\v]+")


def least_places(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, places): where any WIDTH successive shingles of a text start and their smallest hash lies, the leftmost of equals."""
    n = len(hashes)
    if n < WIDTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.arange(n, dtype=np.uint64)
    low = np.uint64((1 << 24) - 1)
    least = hashes & ~low | places  # a run of texts has fewer than 2**24 shingles, or is one text cut by the caller
    span = 1
    while span * 2 <= WIDTH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    starts = n - WIDTH + 1
    least = np.minimum(least[:starts], least[WIDTH - span : WIDTH - span + starts])
    ends = np.repeat(offsets[1:], np.diff(offsets))[:starts]
    inside = np.flatnonzero(places[:starts] + WIDTH <= ends)
    return inside, (least & low)[inside].astype(np.int64)


def window_centres(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The places of least_places, each once."""
    return np.unique(least_places(hashes, offsets)[1])


def window_ends(hashes: np.ndarray, centres: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last shingle of each centre's window. The parents of a centre in the Cartesian tree are centres too."""
    text = np.searchsorted(offsets, centres, "right") - 1
    lefts, rights = offsets[text].tolist(), (offsets[text + 1] - 1).tolist()
    values, places, texts = hashes[centres].tolist(), centres.tolist(), text.tolist()
    stack: list[int] = []
    for i, value in enumerate(values):
        if stack and texts[stack[-1]] != texts[i]:
            stack.clear()
        while stack and values[stack[-1]] > value:
            rights[stack.pop()] = places[i] - 1
        if stack:
            lefts[i] = places[stack[-1]] + 1
        stack.append(i)
    return np.array(lefts), np.array(rights)


def compact_windows(docs: DataFrame) -> DataFrame:
    """Windows of all texts by their smallest hash.

    ``place`` packs the centre, the reach to both sides and the hash function. Of the windows of one run of texts with the
    same hash, the first text's goes on alone, and the others name it as ``other``: a passage in a third of
    all documents leaves each run once. ``value`` is what a row is dealt by.
    """
    fields = ["value", "doc", "key", "place", "other_doc", "other_key", "other_place"]

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, keys = (np.asarray(batch.column(i)) for i in (0, 1))
        parts = []
        shingles, offsets = shingle_hashes(batch.column(2), SHINGLE)
        for k in range(SAMPLES):
            hashes = mix(shingles, k + 1)
            at = window_centres(hashes, offsets)
            left, right = window_ends(hashes, at, offsets)
            text = np.searchsorted(offsets, at, "right") - 1
            place = (at - offsets[text]) << 32 | np.minimum(at - left, REACH) << 17 | np.minimum(right - at, REACH) << 2 | k
            parts.append((hashes[at].view(np.int64), ids[text], keys[text], place))
        least, doc, key, place = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((place, key, doc, least))
        least, doc, key, place = least[order], doc[order], key[order], place[order]
        new = np.ones(len(least), bool)
        new[1:] = least[1:] != least[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(least)), 0))
        keep = np.flatnonzero(new | (key != key[first]))
        keep = keep[np.argsort(key[keep], kind="stable")]  # a text's rows lie together, which packs them well
        others = [pa.array(column[first][keep], mask=new[keep]) for column in (doc, key, place)]
        # A linked row is done: it is dealt by its own text, not by the hash it shares with many.
        value = np.where(new, least, key)
        return pa.record_batch([*(pa.array(column[keep]) for column in (value, doc, key, place)), *others], names=fields)

    return map_text_runs(docs.select("doc", "key", "text"), windows, ", ".join(f"{field} long" for field in fields), 2, RUN_BYTES)


def linked_windows(windows: DataFrame) -> DataFrame:
    """Each window with the first one of another text that has the same smallest hash."""
    same = Window.partitionBy("value", F.col("other_key").isNull()).orderBy("doc", "key", "place")
    first = {name: F.first(name).over(same) for name in ("doc", "key", "place")}
    return windows.select(
        "doc", "key", "place", *(F.coalesce(f"other_{name}", column).alias(f"other_{name}") for name, column in first.items())
    ).where("key != other_key")


def without_found(linked: DataFrame, passages: DataFrame) -> DataFrame:
    """Those of ``linked`` whose text has no found passage on all words that the window may share.

    ``passages`` has (key, start_word, reach). Each text is one row here, with its windows and passages.
    """
    texts = linked.groupBy("key").agg(F.collect_list(F.struct("place", "other_key", "other_place")).alias("windows"))
    found = passages.groupBy("key").agg(F.collect_set(F.struct("start_word", "reach")).alias("found"))

    def alone(window):
        at = F.shiftright(window["place"], 32)
        return ~F.exists("found", lambda one: (one["start_word"] <= F.greatest(at - WIDTH + 1, F.lit(0))) & (one["reach"] >= at + WORDS))

    left = F.when(F.col("found").isNull(), F.col("windows")).otherwise(F.filter("windows", alone))
    return texts.join(found, "key", "left").select("key", F.inline(left))


def similar_texts(linked: DataFrame) -> DataFrame:
    """Pairs of a text and an earlier one that share windows of ENOUGH hash functions: (doc, key, other_doc, other_key, low, high).

    ``low`` and ``high`` are the first and last shingle of the earlier text that the shared windows reach.
    """

    def field(name: str, shift: int):
        return F.shiftright(name, shift).bitwiseAND(REACH)

    at = F.shiftright("other_place", 32)
    return (
        linked.select(
            "doc",
            "key",
            "other_doc",
            "other_key",
            F.expr("shiftleft(1, cast(place & 3 as int))").alias("sample"),
            (at - F.least(field("place", 17), field("other_place", 17))).alias("low"),
            (at + F.least(field("place", 2), field("other_place", 2))).alias("high"),
        )
        .groupBy("doc", "key", "other_doc", "other_key")
        .agg(F.bit_count(F.bit_or("sample")).alias("samples"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where(F.col("samples") >= ENOUGH)
        .drop("samples")
    )


def same_runs(linked: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs as of similar_texts, of a text and the first one that has the same WORDS words, or the same two smallest hashes in as many.

    Only where the smallest hashes are also in another text, which ``linked`` tells, can a passage repeat.
    """

    def centre(key: str, place: str):
        return F.struct(F.col(key).alias("key"), F.expr(f"shiftleft(shiftright({place}, 32), 2) | ({place} & 3)").alias("centre"))

    sides = linked.select(F.explode(F.array(centre("key", "place"), centre("other_key", "other_place"))).alias("side")).select("side.*")
    centres = sides.groupBy("key").agg(F.collect_set("centre").alias("centres"))

    def runs(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        ids, keys = (np.asarray(batch.column(i)) for i in (0, 1))
        shingles, offsets = shingle_hashes(batch.column(2), SHINGLE)
        marked = np.asarray(batch.column(3).flatten())
        places = np.repeat(offsets[:-1], [len(marks) for marks in batch.column(3)]) + (marked >> 2)
        least, repeated = [], []
        for k in range(SAMPLES):
            hashes = mix(shingles, k + 1)
            starts, at = least_places(hashes, offsets)
            least.append(hashes[at])
            repeated.append(np.isin(least[k], hashes[places[marked & 3 == k]]))
        if not len(starts):
            return None
        text = np.searchsorted(offsets, starts, "right") - 1
        found = [(run_hashes(shingles, WIDTH)[starts], np.logical_and.reduce(repeated), np.ones(len(starts), bool))]
        for i, j in combinations(range(SAMPLES), 2):
            both = mix(least[i] + mix(least[j], j), i)
            new = np.ones(len(both), bool)
            new[1:] = (both[1:] != both[:-1]) | (text[1:] != text[:-1])
            found.append((both, repeated[i] & repeated[j], new))
        parts = []
        for value, keep, new in found:
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(new)) - 1
            first, last = first[keep[first]], last[keep[first]]
            rows, base = text[first], offsets[text[first]]
            parts.append((value[first].view(np.int64), ids[rows], keys[rows], starts[first] - base, starts[last] - base + WIDTH - 1))
        value, doc, key, low, high = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((low, key, doc, value))
        value, doc, key, low, high = (column[order] for column in (value, doc, key, low, high))
        new = np.ones(len(value), bool)
        new[1:] = value[1:] != value[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(value)), 0))
        # Within the batch each pair of texts is told once, with all that they share.
        linked = np.flatnonzero(key != key[first])
        linked = linked[np.lexsort((key[first[linked]], key[linked]))]
        other = first[linked]
        change = np.ones(len(linked), bool)
        change[1:] = (key[linked][1:] != key[linked][:-1]) | (key[other][1:] != key[other][:-1])
        cuts = np.flatnonzero(change)
        lows, highs = (f.reduceat(c[other], cuts) if len(cuts) else c[:0] for f, c in ((np.minimum, low), (np.maximum, high)))
        pair, other = linked[cuts], other[cuts]
        alone = np.flatnonzero(new)
        alone = alone[np.argsort(key[alone], kind="stable")]
        own = [column[alone] for column in (value, doc, key, low, high)]
        told = [key[pair], doc[pair], key[pair], lows, highs]
        columns = [pa.array(np.concatenate(both)) for both in zip(own, told, strict=True)]
        others = [pa.array(np.concatenate([c[alone], c[other]]), mask=np.arange(len(alone) + len(pair)) < len(alone)) for c in (doc, key)]
        return pa.record_batch([*columns, *others], names=fields)

    fields = ["value", "doc", "key", "low", "high", "other_doc", "other_key"]
    texts = docs.join(centres, "key").select("doc", "key", "text", "centres")
    rows = map_text_runs(texts, runs, ", ".join(f"{field} long" for field in fields), 2, RUN_BYTES)
    same = Window.partitionBy("value", F.col("other_key").isNull()).orderBy("doc", "key", "low")
    first = [F.when(F.col("other_key").isNull(), F.first(name).over(same)).otherwise(F.col(name)).alias(name) for name in ("low", "high")]
    others = [F.coalesce(f"other_{name}", F.first(name).over(same)).alias(f"other_{name}") for name in ("doc", "key")]
    return rows.select("doc", "key", *others, *first).where("key != other_key")


def shared_spans(mine: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Passages [start, end) in words of a text, given which of its shingles the other text has too.

    Runs of shared shingles are joined while the share of them stays at ``similarity`` or more.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8))).tolist()
    spans: list[list[int]] = []
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        if spans and spans[-1][2] + end - start >= similarity * (end - spans[-1][0]):
            spans[-1][1:] = end, spans[-1][2] + end - start
        else:
            spans.append([start, end, end - start])
    return [(start, end + SHINGLE - 1) for start, end, _ in spans if end - start >= WIDTH]


def repeated_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every passage of WORDS words or more that an earlier document (by doc_id) has too, exactly or nearly.

    Returns (doc_id, key, start_word, end_word, first_doc_id): the words [start_word, end_word) of the text, counted
    between ASCII white space, and a document that has them earlier. The earliest document with a passage has no row
    for it. Each passage has one row, with the first document it was compared with, not always the earliest. ``key`` tells apart texts stored
    under one doc_id; a null doc_id counts as the last. Null and short texts have no passages.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )
    linked = stored(linked_windows(compact_windows(rows)), "linked-windows")
    similar = stored(similar_texts(linked), "similar-texts")
    passages = stored(shared_passages(similar, rows, similarity), "passages")
    # Where that leaves repeated windows without a passage, their texts are linked in other ways too.
    pairs = same_runs(without_found(linked, passages), rows).groupBy("doc", "key", "other_doc", "other_key")
    pairs = pairs.agg(F.min("low").alias("low"), F.max("high").alias("high"))
    compared = similar.select("key", "other_key", F.col("low").alias("_low"), F.col("high").alias("_high"))
    known = (pairs["key"] == compared["key"]) & (pairs["other_key"] == compared["other_key"]) & (F.col("_low") <= F.col("low")) & (F.col("_high") >= F.col("high"))
    pairs = stored(pairs.join(compared, known, "left_anti"), "other-texts")
    none = F.lit((1 << 63) - 1)
    found = passages.unionByName(shared_passages(pairs, rows, similarity))
    found = found.groupBy("doc", "key", "start_word", "end_word").agg(F.min("other_doc").alias("other_doc"))
    return found.select(F.nullif("doc", none).alias("doc_id"), "key", "start_word", "end_word", F.nullif("other_doc", none).alias("first_doc_id"))


def shared_passages(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Passages that the texts of each pair share, with the pair's columns doc, key and other_doc.

    ``pairs`` must be stored, as it is read several times. ``reach`` is end_word, or lies WORDS beyond it at the text's end.
    """
    pairs = pairs.withColumn("pair", F.xxhash64("key", "other_key"))

    def words(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for start, stop in text_runs(batch.column(1)):
            hashes, offsets = word_hashes(batch.column(1)[start:stop])
            flat, bounds = hashes.astype("<u4").tobytes(), (offsets * 4).tolist()
            found += [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["key", "words"])

    wanted = pairs.select("key", "pair", F.lit(0).alias("low"), F.lit((1 << 29) - 1).alias("size"), F.lit(True).alias("own")).unionByName(
        pairs.select(
            F.col("other_key").alias("key"),
            "pair",
            F.col("low").cast("int"),
            (F.col("high") - F.col("low") + SHINGLE).cast("int").alias("size"),
            F.lit(False).alias("own"),
        )
    )
    texts = map_batches(docs.select("key", "text"), words, "key long, words binary")
    parts = texts.join(wanted, "key").select("pair", "own", F.expr("substring(words, low * 4 + 1, size * 4)").alias("words"))
    both = parts.groupBy("pair").agg(
        F.any_value(F.when(F.col("own"), F.col("words")), True).alias("mine"),
        F.any_value(F.when(~F.col("own"), F.col("words")), True).alias("theirs"),
    )

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for pair, mine, theirs in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            own, other = (join_words(np.frombuffer(w, "<u4").astype(np.uint64), np.array([0, len(w) // 4]), SHINGLE)[0] for w in (mine, theirs))
            whole = len(mine) // 4
            out += [(pair, start, end, end + WORDS * (end == whole)) for start, end in shared_spans(np.isin(own, other), similarity)]
        return pa.record_batch([pa.array([row[i] for row in out], pa.int64()) for i in range(4)], names=["pair", "start_word", "end_word", "reach"])

    spans = map_batches(both, compare, "pair long, start_word long, end_word long, reach long")
    return spans.join(pairs, "pair").select("doc", "key", "other_doc", "start_word", "end_word", "reach")


def text_key():
    """A number for a row's doc_id and text together."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans``; white space before a cut goes with it."""
    drop = np.zeros(max(end for _, end in spans) + 1, bool)
    for start, end in spans:
        drop[start:end] = True
    kept, at = [], 0
    for i, word in enumerate(WORD.finditer(text)):
        if i >= len(drop):
            break
        if not drop[i]:
            kept.append(text[at : word.end()])
        at = word.end()
    return "".join([*kept, text[at:]]).strip()


def without_repeats(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that has it. Rows and columns stay."""
    spans = repeated_passages(docs, similarity).groupBy("key").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, lambda text, some: cut_words(text, [(s["start_word"], s["end_word"]) for s in some]))

    rows = stored(docs.withColumn("key", text_key()).join(spans, "key", "left").drop("key"), "passages-of-texts")
    whole = rows.where("spans IS NULL").drop("spans")
    changed = rows.where("spans IS NOT NULL").withColumn("text", cut("text", "spans")).drop("spans")
    return whole.unionByName(changed)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_corpus(spark, root, "documents")).drop("key")
