"""Stretches of a text that repeat one phrase over and over.

A run is a stretch of words with a smallest period q (words q apart are equal) that no
neighbouring word extends. Every run contains the longest Lyndon word that starts at one
of its places, in the order of words or in its reverse; the suffix tree of the text gives
these words, and the trees of the text and of its reversal tell how far each of them
goes on repeating to the right and to the left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.tables import map_batches, text_runs
from storeroom.llm.words import run_hashes, utf8_column, word_hashes

PERIODS = 4  # times that a phrase stands in a run, at least
LEAST_WORDS = 6
GRAM = 5  # every run of words this long inside a run of LEAST_WORDS words and PERIODS periods occurs twice in the text

RUN = "struct<start: long, length: long, period: long>"


class SuffixTree:
    """The suffix tree of a list of whole numbers, built from left to right by Ukkonen's algorithm.

    The last number must occur once. ``overlap`` gives the common prefix of two suffixes in constant time: the depth of
    the lowest node above both leaves, which is the least depth that a tour through the tree passes between them.
    """

    def __init__(self, text: list[int]):
        size = len(text)
        wide = max(text) + 1
        starts, ends, links, edges = [0], [0], [0], {}  # an edge's key is its upper node times ``wide`` plus its first number
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            above = 0
            while waiting:
                if not length:
                    edge = i
                key = node * wide + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    ends.append(size)
                    links.append(0)
                    if above:
                        links[above] = node
                        above = 0
                else:
                    start = starts[child]
                    span = ends[child] - start
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if above:
                            links[above] = node
                        break
                    middle = len(starts)
                    starts += start, i
                    ends += start + length, size
                    links += 0, 0
                    edges[key] = middle
                    edges[middle * wide + symbol] = middle + 1
                    edges[middle * wide + text[start + length]] = child
                    starts[child] = start + length
                    if above:
                        links[above] = middle
                    above = middle
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._tour(np.array(starts), np.array(ends), edges, wide, size)

    def _tour(self, starts: np.ndarray, ends: np.ndarray, edges: dict, wide: int, size: int) -> None:
        """Visit the leaves in the order of their suffixes, and note the least depth passed on the way to each."""
        keys, children = np.fromiter(edges.keys(), np.int64, len(edges)), np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(-keys)
        parents, children = keys[order] // wide, children[order].tolist()
        nodes = np.arange(len(starts))
        first, last = (np.searchsorted(-parents, -nodes, side).tolist() for side in ("left", "right"))
        spans, leaf = (ends - starts).tolist(), (ends == size).tolist()
        depths = [0] * len(spans)
        visited, low = [], []
        least = 0
        stack = [(0, 0)]
        while stack:
            node, above = stack.pop()
            if above < least:
                least = above
            depth = depths[node] = above + spans[node]
            if leaf[node]:
                visited.append(size - depth)
                low.append(least)
                least = size
            else:
                stack += [(child, depth) for child in children[first[node] : last[node]]]
        self.ranks = np.empty(size, np.int64)
        self.ranks[visited] = np.arange(size)
        # Row k holds the least of any 2**k successive depths.
        self.table = np.tile(np.array(low, np.int32), (size.bit_length(), 1))
        for k in range(1, size.bit_length()):
            span, below = 1 << k - 1, self.table[k - 1]
            self.table[k, : size - span] = np.minimum(below[:-span], below[span:])

    def overlap(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes of different suffixes, given by their starts."""
        a, b = self.ranks[one], self.ranks[other]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(b - a + 1)[1] - 1
        return np.minimum(self.table[level, a], self.table[level, b - (1 << level) + 1])


def next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value; the length if there is none."""
    following, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            following[open_places.pop()] = i
        open_places.append(i)
    return following


def find_runs(text: list[int], periods: int = PERIODS, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` numbers and ``periods`` periods (2 or more), by start and period."""
    n = len(text)
    if n < max(least, periods):
        return np.zeros((0, 3), np.int64)
    end = max(text) + 1
    tree = SuffixTree([*text, end])
    ranks = tree.ranks.tolist()
    at = np.tile(np.arange(n), 2)
    # The longest Lyndon word at a place ends before the next smaller suffix.
    after = np.concatenate([next_smaller(ranks)[:n], next_smaller([-rank for rank in ranks])[:n]])
    # The first such word of a run starts within its first period.
    inside = after < n
    at, after = at[inside], after[inside]
    right = tree.overlap(at, after)
    far = right >= (periods - 2) * (after - at)
    at, after, right = at[far], after[far], right[far]
    if not len(at):
        return np.zeros((0, 3), np.int64)
    left = np.zeros(len(at), np.int64)
    inner = at > 0
    left[inner] = SuffixTree([*text[::-1], end]).overlap(n - at[inner], n - after[inner])
    period = after - at
    runs = np.column_stack([at - left, period, left + period + right])
    return np.unique(runs[runs[:, 2] >= np.maximum(least, periods * period)], axis=0)[:, [0, 2, 1]]


def repeated_grams(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each place whether the GRAM words from there occur again in the same text."""
    places = len(words) - GRAM + 1
    again = np.zeros(len(words), bool)
    if places > 0:
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        inside = np.flatnonzero(text[:places] == text[GRAM - 1 :])
        hashes = run_hashes(words, GRAM)[inside] + text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again[inside[order[1:][same]]] = again[inside[order[:-1][same]]] = True
    return again


def text_run_list(words: list[bytes], again: np.ndarray) -> np.ndarray:
    """Runs of one text. Only stretches whose GRAMs all occur again can hold one, so the trees are built of these,
    with a number of its own between any two stretches."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
    starts, stops = edges[::2], edges[1::2] + GRAM - 1
    long = stops - starts >= LEAST_WORDS
    starts, stops = starts[long], stops[long]
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    numbers: dict[bytes, int] = {}
    text, places = [], []
    for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
        text += [numbers.setdefault(word, len(numbers)) for word in words[start:stop]]
        text.append(numbers.setdefault(b" %d" % start, len(numbers)))
        places += range(start, stop + 1)
    runs = find_runs(text)
    runs[:, 0] = np.array(places)[runs[:, 0]]
    return runs


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row of ``docs``.

    ``runs`` lists every run of PERIODS periods or more and LEAST_WORDS words or more by start and period, with places
    counted in words between ASCII white space. ``collapsed`` is the text with one period left of each run and one space
    between words. Null texts and those without words have no runs and collapse to ''. Repeated rows stay repeated.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, counts, texts = [], [], []
        for start, stop in text_runs(batch.column(1)):
            column = batch.column(1)[start:stop]
            hashes, offsets = word_hashes(column)
            again = repeated_grams(hashes, offsets)
            data, bounds = utf8_column(column)
            whole, bounds, places = data.tobytes(), bounds.tolist(), offsets.tolist()
            for i in range(stop - start):
                words, some = whole[bounds[i] : bounds[i + 1]].split(), again[places[i] : places[i + 1]]
                runs = text_run_list(words, some) if some.any() else np.zeros((0, 3), np.int64)
                if len(runs):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                found.append(runs)
                counts.append(len(runs))
                texts.append(b" ".join(words).decode())
        runs = np.concatenate(found)
        rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), rows)
        return pa.record_batch([batch.column(0), lists, pa.array(texts, pa.string())], names=[id_column, "runs", "collapsed"])

    return map_batches(docs.select(id_column, text_column), collapse, f"{id_column} {kind}, runs array<{RUN}>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row a document: the number of its runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the shortest period. Without a run its columns are null.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("most"), r["start"], r["period"], r["length"]))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.array_min(order)
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.call_function("div", best["length"] * 1000, best["period"]).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
