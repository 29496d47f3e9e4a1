"""Compact document fingerprints that estimate how much two texts share.

One-permutation MinHash: each shingle of five words is hashed once, its high
bits choose a bin and the bin keeps its smallest hash. Empty bins copy the bin
that a fixed sequence of hashes leads to (optimal densification), so bins of two
texts agree with the probability of their Jaccard similarity. Only the low bits
of each bin are stored; the estimate corrects for chance agreement.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.tables import read_corpus, text_runs
from storeroom.llm.words import mix, shingle_hashes

BINS = 512
BITS = 4
EMPTY = np.iinfo(np.uint64).max


def fingerprint(texts: pa.Array) -> np.ndarray:
    """Bins of each text, one row a text, each reduced to its low BITS bits. Texts without words have all bins full."""
    hashes, offsets = shingle_hashes(texts)
    bins = np.full(len(texts) * BINS, EMPTY, np.uint64)
    texts_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    where = texts_of * BINS + (hashes >> np.uint64(64 - (BINS - 1).bit_length())).astype(np.int64)
    np.minimum.at(bins, where, mix(hashes, 1) >> np.uint64(1))
    bins = bins.reshape(len(texts), BINS)
    full = bins != EMPTY
    some = full.any(axis=1)
    rows, columns = np.nonzero(~full & some[:, None])
    attempt = 1
    while len(rows):
        source = (mix(columns.astype(np.uint64), 1000 + attempt) % np.uint64(BINS)).astype(np.int64)
        hit = full[rows, source]
        bins[rows[hit], columns[hit]] = bins[rows[hit], source[hit]]
        rows, columns = rows[~hit], columns[~hit]
        attempt += 1
    return (bins & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def pack(bins: np.ndarray) -> list[str]:
    """Fingerprints as hex strings, two bins a byte."""
    packed = (bins[:, ::2] << BITS | bins[:, 1::2]).astype(np.uint8)
    return [row.tobytes().hex() for row in packed]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, row by row: agreeing bins less those that agree by chance."""
    chance = 1 / (1 << BITS)
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0.0, 1.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last third (rounded down) replaced by as many first characters of ``following``."""
    size = len(text) // 3
    return text[: len(text) - size] + following[:size]


def with_next(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread (doc_id, text) over tasks by descending doc_id, each task closed by the document that follows its last.

    Adds ``part`` (tasks hold whole parts, in order) and ``follows`` (true for that copy of the next part's
    first document; after the last document comes the first). Texts are shuffled once; only one id a part
    reaches the driver. Ties in doc_id go by text; a null doc_id comes last.
    """
    spark = docs.sparkSession
    partitions = partitions or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    # Up to 256 cells between quantiles, each cut evenly: parts are alike in size wherever ids cluster.
    cells = min(256, partitions)
    cuts = sorted(set(ids.approxQuantile("doc_id", [i / cells for i in range(cells + 1)], 0.25 / cells)))
    steps = -(-partitions // cells)
    if len(cuts) < 2:
        part = F.lit(0).cast("long")
    else:
        bounds = F.array(*[F.lit(int(c)).cast("long") for c in cuts])
        cell = F.greatest(F.lit(1), F.least(F.lit(len(cuts) - 1), F.size(F.filter(bounds, lambda c: c <= F.col("doc_id")))))
        low, high = F.element_at(bounds, cell), F.element_at(bounds, cell + 1)
        share = F.floor((F.col("doc_id") - low) / (high - low) * steps)
        step = F.greatest(F.lit(0), F.least(F.lit(steps - 1), share))
        part = -(cell * steps + step)
    part = F.coalesce(part.cast("long"), F.lit(1).cast("long"))
    heads = docs.select("doc_id", part.alias("part")).groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()
    if not heads:
        return docs.select("doc_id", "text", F.lit(0).cast("long").alias("part"), F.lit(False).alias("follows"))
    before = {head["doc_id"]: heads[i - 1]["part"] for i, head in enumerate(heads)}
    links = spark.createDataFrame(list(before.items()), "head long, before long")
    rows = docs.withColumn("part", part).join(F.broadcast(links), F.col("doc_id").eqNullSafe(F.col("head")), "left")
    copies = F.array(
        F.struct("part", F.lit(False).alias("follows")),
        F.struct(F.col("before").alias("part"), F.lit(True).alias("follows")),
    )
    placed = F.when(F.col("before").isNull(), F.slice(copies, 1, 1)).otherwise(copies)
    return (
        rows.select("doc_id", "text", F.explode(placed).alias("at"))
        .select("doc_id", "text", "at.part", "at.follows")
        .repartition(max(1, partitions // 4), "part")
        .sortWithinPartitions("part", "follows", F.col("doc_id").desc_nulls_last(), "text")
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and their likeness to each other and to the next document.

    The edited text has its last third replaced by the start of the next document by descending doc_id.
    Null texts are empty; two texts without words are alike (1.0). Repeated rows follow each other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def run(batches):
        held = None  # the row that waits for its next
        for batch in batches:
            for start, stop in text_runs(batch.column(1)):
                some = batch.slice(start, stop - start)
                rows = list(zip(*[column.to_pylist() for column in some.columns], strict=True))
                rows = [held, *rows] if held else rows
                held = rows[-1]
                # A part's end has several such copies where doc_ids repeat; only the first is the next document.
                pairs = [i for i in range(len(rows) - 1) if not rows[i][3]]
                if not pairs:
                    continue
                bins = fingerprint(pa.array([row[1] for row in rows]))
                changed = [edited(rows[i][1], rows[i + 1][1]) for i in pairs]
                new = fingerprint(pa.array(changed))
                own, following = bins[pairs], bins[[i + 1 for i in pairs]]
                yield pa.record_batch(
                    [
                        pa.array([rows[i][0] for i in pairs], batch.column(0).type),
                        pa.array([len(rows[i][1]) for i in pairs], pa.int64()),
                        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed]),
                        pa.array(pack(own)),
                        pa.array(pack(new)),
                        pa.array(likeness(own, new)),
                        pa.array(likeness(own, following)),
                    ],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return with_next(texts).mapInArrow(
        run,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return compare_with_next(read_corpus(spark, root, "documents"))
