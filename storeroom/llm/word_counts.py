"""Token counts of texts under a word-level BPE vocabulary, without producing the tokens.

Every distinct word is merged once on a heap with a linked list: its count is
its initial symbols minus the merges made.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.merges import merge_in_place
from storeroom.llm.tables import read_corpus, text_runs, tokenizer_file
from storeroom.llm.vocabulary import PartValues, WordVocabulary, solid_parts

# Counts kept per task before the store starts afresh.
KEPT_WORDS = 700_000


class WordTokenCounter:
    """Counts the tokens of texts by a vocabulary file."""

    def __init__(self, path: str):
        self.vocabulary = WordVocabulary(path)
        self.rank_of = {pair: rank for rank, pair in enumerate(self.vocabulary.merges)}.get
        self.parts = PartValues(self.vocabulary, self.count_word, dict.fromkeys(self.vocabulary.special, 1), 0, KEPT_WORDS)

    def count_word(self, word: str) -> int:
        """Initial symbols minus merges."""
        symbols = list(self.vocabulary.spell(word))
        symbols[-1] += self.vocabulary.suffix
        return len(symbols) - merge_in_place(symbols, self.rank_of)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        parts = [solid_parts(text) for text in texts]
        self.parts.learn(set().union(*parts))
        return [sum(map(self.parts.__getitem__, some)) for some in parts]


@lru_cache(maxsize=2)
def load_counter(path: str) -> WordTokenCounter:
    """The counter of a vocabulary file, loaded once a process."""
    return WordTokenCounter(path)


def count_tokens(df: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``df``; a null text counts as empty. Repeated rows stay repeated."""
    kind = df.schema[id_column].dataType.simpleString()

    def run(batches):
        counter = load_counter(vocabulary_path)
        for batch in batches:
            counts = []
            for start, stop in text_runs(batch.column(2)):
                counts += counter.count([text or "" for text in batch.column(2)[start:stop].to_pylist()])
            yield pa.record_batch([*batch.columns[:2], pa.array(counts, pa.int64())], names=[id_column, "n_bytes", "n_tokens"])

    rows = df.select(id_column, F.octet_length(F.coalesce(text_column, F.lit(""))).cast("long").alias("n_bytes"), text_column)
    return rows.mapInArrow(run, f"{id_column} {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is over ``limit`` tokens."""
    counts = count_tokens(read_corpus(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
