"""Byte-level BPE encoding and decoding of text columns.

Pieces (matches of the split pattern) are encoded together: pieces of similar
length form one padded matrix of token ids, and every round each row merges
its lowest-ranked pair, found by hashed lookup, and is compacted. Texts repeat
their words, so each task encodes a distinct word once and joins the stored ids.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.merges import merge_in_place
from storeroom.llm.tables import read_corpus, text_runs, tokenizer_file

# White space is spelled out as the Unicode property, which is what \s means to the rank files' own library.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_RANK = np.iinfo(np.int32).max
# Word ids kept per task before the store starts afresh.
KEPT_WORDS = 500_000
# Longer pieces merge one by one on a heap: a matrix would pass over the whole row for every merge.
LONG_PIECE = 1_000


class PairRanks:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, tokens: dict[bytes, int]):
        pairs, ranks = [], []
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    ranks.append(rank)
        pairs, ranks = np.array(pairs, np.int64), np.array(ranks, np.int32)
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        # A token that can start a merge of lower rank than its own must be merged one place at a time.
        self.eager = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self.eager[(pairs >> 32)[ranks < pairs >> 32]] = True
        self.eager[(pairs & 0xFFFFFFFF)[ranks < pairs & 0xFFFFFFFF]] = True
        slots = self._slots(pairs)
        while len(pairs):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = pairs[free]
            self.ranks[slots[free]] = ranks[free]
            left = self.keys[slots] != pairs
            # Of several pairs written to one slot the last stays; its rank must be the matching one.
            self.ranks[slots[~left]] = ranks[~left]
            pairs, ranks, slots = pairs[left], ranks[left], (slots[left] + 1) & (len(self.keys) - 1)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NO_RANK where the pair doesn't merge or holds padding (-1)."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._slots(pairs)
        found = self.keys[slots]
        ranks = np.where(found == pairs, self.ranks[slots], NO_RANK)
        open_ = np.nonzero((found != pairs) & (found != -1) & (left >= 0) & (right >= 0))
        while len(open_[0]):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == pairs[open_]
            ranks[tuple(axis[hit] for axis in open_)] = self.ranks[slots[open_]][hit]
            rest = ~hit & (found != -1)
            open_ = tuple(axis[rest] for axis in open_)
        ranks[(left < 0) | (right < 0)] = NO_RANK
        return ranks


class BytePairEncoder:
    """Encodes and decodes texts by a rank table (token bytes to id)."""

    def __init__(self, tokens: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.bytes_of = {rank: token for token, rank in tokens.items()}
        self.pair_ranks = PairRanks(tokens)
        self.byte_ids = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        self.pattern = regex.compile(pattern)
        # A space inside longer white space, where cutting a text before the space would change its pieces.
        self.inner_space = regex.compile(r"\p{White_Space} (?!\P{White_Space})")
        self.led: dict[str, bytes] = {}  # ids of " " + word
        self.bare: dict[str, bytes] = {}

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to a matrix with one piece a row, padded with -1 at the end."""
        done = np.full(ids.shape, -1, np.int32)
        rows = np.arange(len(ids))
        while len(rows):
            ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:]) if ids.shape[1] > 1 else np.full((len(ids), 1), NO_RANK)
            best = ranks.min(axis=1)
            over = best == NO_RANK
            if over.any():
                done[rows[over], : ids.shape[1]] = ids[over]
                rows, ids, ranks, best = rows[~over], ids[~over], ranks[~over], best[~over]
                if not len(rows):
                    break
            hits = ranks == best[:, None]
            # In a run of overlapping hits (a a a a) every second one merges, from the left.
            place = np.arange(hits.shape[1])
            before = np.maximum.accumulate(np.where(hits, -1, place), axis=1)
            hits &= (place - before) % 2 == 1
            single = self.pair_ranks.eager[best]
            if single.any():
                first = hits[single].argmax(axis=1)
                hits[single] = place == first[:, None]
            keep = ids >= 0
            keep[:, 1:] &= ~hits
            ids[:, :-1][hits] = np.broadcast_to(best[:, None], hits.shape)[hits]
            sizes = keep.sum(axis=1)
            shorter = np.full((len(ids), sizes.max()), -1, np.int32)
            shorter[np.arange(shorter.shape[1]) < sizes[:, None]] = ids[keep]
            ids = shorter
        return done

    def encode_pieces(self, pieces: list[bytes], cells: int = 1 << 17) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        whole = self.tokens
        lengths = np.array([0 if p in whole else len(p) for p in pieces], np.int64)
        for i in np.flatnonzero(lengths == 0):
            if pieces[i]:
                out[i] = whole[pieces[i]].to_bytes(4, "little")
        for i in np.flatnonzero(lengths > LONG_PIECE):
            out[i] = self.encode_long(pieces[i])
            lengths[i] = 0
        order = np.argsort(lengths, kind="stable")
        at = int(np.searchsorted(lengths[order], 1))
        while at < len(order):
            # Rows of one matrix are at most a quarter longer than its shortest.
            width = int(lengths[order[at]]) * 5 // 4
            stop = min(int(np.searchsorted(lengths[order], width, "right")), at + max(1, cells // width))
            chosen = order[at:stop]
            sizes = lengths[chosen]
            ids = np.full((len(chosen), int(sizes.max())), -1, np.int32)
            joined = np.frombuffer(b"".join([pieces[i] for i in chosen]), np.uint8)
            ids[np.arange(ids.shape[1]) < sizes[:, None]] = self.byte_ids[joined]
            merged = self.merge(ids)
            counts = (merged >= 0).sum(axis=1)
            flat = merged[merged >= 0].astype("<u4").tobytes()
            ends = np.cumsum(counts) * 4
            for i, start, end in zip(chosen.tolist(), (ends - counts * 4).tolist(), ends.tolist(), strict=True):
                out[i] = flat[start:end]
            at = stop
        return out

    def encode_long(self, piece: bytes) -> bytes:
        """Ids of one long piece."""
        symbols = [piece[i : i + 1] for i in range(len(piece))]
        merge_in_place(symbols, lambda pair: self.tokens.get(pair[0] + pair[1]))
        return np.array([self.tokens[s] for s in symbols if s is not None], "<u4").tobytes()

    def _learn(self, store: dict[str, bytes], words: set[str], lead: str) -> None:
        # A word of letters only is one piece.
        plain = [word for word in words if word.isalpha()]
        store.update(zip(plain, self.encode_pieces([(lead + word).encode() for word in plain]), strict=True))
        words = [word for word in words if not word.isalpha()]
        cut = [[p.encode() for p in self.pattern.findall(lead + word)] for word in words]
        distinct = list({p for pieces in cut for p in pieces})
        ids = dict(zip(distinct, self.encode_pieces(distinct), strict=True))
        for word, pieces in zip(words, cut, strict=True):
            store[word] = b"".join([ids[p] for p in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        heads, tails = [], []
        for text in texts:
            if self.inner_space.search(text):
                heads.append(self.pattern.findall(text))
                tails.append([])
            else:
                head, *tail = text.split(" ")
                heads.append([head])
                tails.append(tail)
        for store, parts, lead in ((self.bare, heads, ""), (self.led, tails, " ")):
            wanted = set().union(*parts)
            if len(store) > KEPT_WORDS:
                store.clear()
            self._learn(store, wanted.difference(store), lead)
        return [
            b"".join([*map(self.bare.__getitem__, head), *map(self.led.__getitem__, tail)])
            for head, tail in zip(heads, tails, strict=True)
        ]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids (little-endian unsigned 32-bit) stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file (base64 token and rank a line), loaded once a process."""
    with open(path, "rb") as lines:
        return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(df: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (binary).

    ``decoded`` is what the ids decode to. A null text counts as empty: no ids. Repeated rows stay
    repeated; other columns are left out.
    """
    kind = df.schema[id_column].dataType.simpleString()

    def encode(batch: pa.RecordBatch):
        encoder = load_encoder(ranks_path)
        for start, stop in text_runs(batch.column(1)):
            texts = [text or "" for text in batch.column(1)[start:stop].to_pylist()]
            ids = encoder.encode(texts)
            yield start, stop, ids, [encoder.decode(x) for x in ids]

    def run(batches):
        for batch in batches:
            for start, stop, ids, decoded in encode(batch):
                yield pa.record_batch(
                    [batch.column(0)[start:stop], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    names=[id_column, "ids", "decoded"],
                )

    return df.select(id_column, text_column).mapInArrow(run, f"{id_column} {kind}, ids binary, decoded binary")


def encoded_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    encoded = encode_texts(read_corpus(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
