"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's ``docs``, so a failed run can
resume from the last stage's files and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.labels import rows_by_score
from storeroom.llm.near_duplicates import without_near_duplicates
from storeroom.llm.packing import pack_documents
from storeroom.llm.passages import without_repeats
from storeroom.llm.quality import fit_quality
from storeroom.llm.tables import read_corpus, stored, tokenizer_file
from storeroom.llm.toxicity import fit_toxicity


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return rows_by_score(docs, fit_quality(docs, read_corpus(spark, root, "labels")), 0.5, 2.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return rows_by_score(docs, fit_toxicity(docs, read_corpus(spark, root, "labels")), -1.0, 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with passages that an earlier document has cut out."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace("_", "-"))
    return docs
