"""Packing of tokenised documents into sequences of a fixed number of tokens.

Documents are placed online, as they are read, by the sum-of-squares rule: each
goes to the fill level that keeps the sum of squared counts of partially filled
sequences smallest. Only the counts by level and the open sequences are kept.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.tables import read_corpus, text_runs, tokenizer_file
from storeroom.llm.vocabulary import PartValues, WordVocabulary, solid_parts

KEPT_WORDS = 300_000
# Open sequences held in memory; beyond this the fullest are filled and closed.
OPEN_SEQUENCES = 1_000


class WordIds:
    """Token ids of texts by a ``tokenizers`` vocabulary; each distinct word is tokenised once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.vocabulary = WordVocabulary(path)
        self.model = Tokenizer.from_file(path).model
        special = {word: i.to_bytes(4, "little") for word, i in self.vocabulary.special.items()}
        self.parts = PartValues(self.vocabulary, self.word_ids, special, b"", KEPT_WORDS)

    def word_ids(self, word: str) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit integers."""
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(self.vocabulary.spell(word))])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [solid_parts(text) for text in texts]
        self.parts.learn(set().union(*parts))
        return [b"".join(map(self.parts.__getitem__, some)) for some in parts]


@lru_cache(maxsize=2)
def load_word_ids(path: str) -> WordIds:
    """The word ids of a vocabulary file, loaded once a process."""
    return WordIds(path)


class SquaresPacker:
    """Places pieces into sequences of ``size`` tokens."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)  # open sequences at each fill level
        self.open: dict[int, list] = {}  # fill level: sequences, each a list of pieces
        self.n_open = 0

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece of at most ``size`` tokens into a sequence; return the sequence if that closes it."""
        room = self.size - length
        counts = self.levels
        # Change of the sum of squares for each level that the piece may go to; level 0 opens a sequence.
        change = 2 * counts[length:] + 1
        change[room] = 0
        change[1:] += 1 - 2 * counts[1 : room + 1]
        change[1:][counts[1 : room + 1] == 0] = np.iinfo(np.int64).max
        level = room - int(change[::-1].argmin())  # the fullest of equals
        return self._put(level, piece, length)

    def _put(self, level: int, piece: tuple, length: int) -> list | None:
        sequence = self._take(level) if level else []
        sequence.append(piece)
        if level + length == self.size:
            return sequence
        self._keep(level + length, sequence)
        return None

    def _keep(self, level: int, sequence: list) -> None:
        self.levels[level] += 1
        self.n_open += 1
        self.open.setdefault(level, []).append(sequence)

    def _take(self, level: int) -> list:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def close_fullest(self) -> list:
        """Close one of the fullest open sequences; pieces of the emptiest are cut to fill it."""
        fill = int(np.flatnonzero(self.levels)[-1])
        sequence = self._take(fill)
        while fill < self.size and self.n_open:
            level = int(np.flatnonzero(self.levels)[0])
            other = self._take(level)
            doc, start, ids = other.pop()
            cut = min(len(ids) // 4, self.size - fill)
            sequence.append((doc, start, ids[: cut * 4]))
            fill += cut
            if cut * 4 < len(ids):
                other.append((doc, start + cut, ids[cut * 4 :]))
            if other:
                self._keep(level - cut, other)
        return sequence

    def finish(self) -> list[list]:
        """Close what is open; at most one sequence is left short."""
        closed = []
        while self.n_open:
            closed.append(self.close_fullest())
        return closed


def pack_documents(
    df: DataFrame, vocabulary_path: str, size: int = 4096, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack every document's ids, followed by ``end_id``, into sequences of at most ``size`` tokens.

    One row per piece: the id column, ``start`` (ids of the document before the piece), ``ids``
    (binary, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (the
    piece's place in its sequence). A document longer than ``size`` fills whole sequences and its
    rest is packed. Each task packs what it reads, so there is no shuffle; at its end it cuts the last
    pieces to fill gaps and leaves at most one sequence short. A null text is empty: a piece with
    ``end_id`` only. Repeated rows are packed as often as they occur.
    """
    kind = df.schema[id_column].dataType.simpleString()
    fields = [id_column, "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches):
        words = load_word_ids(vocabulary_path)
        first = TaskContext.get().partitionId() << 33
        number = 0
        packer = SquaresPacker(size)
        end = end_id.to_bytes(4, "little")
        id_type = None

        def rows(sequences):
            nonlocal number
            columns = [[] for _ in fields]
            for sequence in sequences:
                offset = 0
                for (doc, total), start, ids in sequence:
                    row = (doc, start, ids, total, first + number, offset)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += len(ids) // 4
                number += 1
            types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=fields)

        for batch in batches:
            id_type = batch.column(0).type
            for begin, stop in text_runs(batch.column(1)):
                docs = batch.column(0)[begin:stop].to_pylist()
                texts = [text or "" for text in batch.column(1)[begin:stop].to_pylist()]
                closed = []
                for doc, ids in zip(docs, words.encode(texts), strict=True):
                    ids += end
                    key = (doc, len(ids) // 4)
                    whole = len(ids) // (4 * size) * size
                    closed += [[(key, at, ids[at * 4 : (at + size) * 4])] for at in range(0, whole, size)]
                    if len(ids) > whole * 4:
                        done = packer.place((key, whole, ids[whole * 4 :]), len(ids) // 4 - whole)
                        if done:
                            closed.append(done)
                        elif packer.n_open > OPEN_SEQUENCES:
                            closed.append(packer.close_fullest())
                if closed:
                    yield rows(closed)
        if packer.n_open:
            yield rows(packer.finish())

    schema = f"{id_column} {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return df.select(id_column, text_column).mapInArrow(run, schema)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    return piece_table(pack_documents(read_corpus(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")))


def piece_table(pieces: DataFrame) -> DataFrame:
    """The pieces with their length and the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
