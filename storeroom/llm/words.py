"""Hashes of words and of runs of words (shingles), computed for a whole Arrow text column at once.

A word is a run of bytes without ASCII white space. Word hashes come from
prefix sums of a polynomial modulo 2**64, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE = 1 << 17
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers (a bijection for every seed)."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE + 4096), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table


def utf8_column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): text i holds the words hashes[offsets[i]:offsets[i + 1]]. Null texts have no words."""
    data, bounds = utf8_column(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    starts[heads] = solid[heads]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | starts[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + SLICE, "right")))
        part = data[at : ends[last - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _power_table(BASE, len(part))[: len(part)], out=sums[1:])
        left = starts[first:last] - at
        hashes[first:last] = (sums[ends[first:last] - at] - sums[left]) * _power_table(INVERSE, len(part))[left]
        first = last
    return mix(hashes), np.searchsorted(starts, bounds, "left")


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, with offsets as in word_hashes.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    words, offsets = word_hashes(texts)
    return join_words(words, offsets, size)


def join_words(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of texts given as word hashes; see shingle_hashes."""
    counts = np.diff(offsets)
    stops = np.repeat(offsets[1:], counts)
    place = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        factor = np.uint64(pow(BASE, 2 * k + 1, 1 << 64))
        term = words[k:] * factor
        term[place[k:] >= stops[: len(words) - k]] = 0
        total[: len(words) - k] += term
    keep = (stops - place >= size) | ((place == np.repeat(offsets[:-1], counts)) & (stops - place < size))
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(n)])


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` successive values, from prefix sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(BASE, len(values))[: len(values)], out=sums[1:])
    starts = max(len(values) - size + 1, 0)
    return mix((sums[size:] - sums[:starts]) * _power_table(INVERSE, len(values))[:starts])


def segment_reduce(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` over each segment along the last axis; ``empty`` for segments without values."""
    out = np.full((*values.shape[:-1], len(offsets) - 1), empty, values.dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[..., full] = ufunc.reduceat(values, offsets[:-1][full], axis=-1)
    return out
