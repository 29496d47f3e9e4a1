"""Near-duplicate documents by weighted MinHash.

A document is its shingles of five words, each weighted by how often it occurs
(TF) and how few documents have it (IDF). Improved consistent weighted sampling
draws signatures that agree with the probability of two documents' weighted
Jaccard similarity; documents that agree on a band of them are candidates, and
each candidate pair is verified on its whole texts.

Equal texts are one node of the graph, so copies never make pairs. A bucket of
many texts isn't expanded into all pairs either: its members are first compared
with a few leaders, chosen as the texts that share the most crowded buckets, which
is where the original of a group of copies lies. Texts of a bucket that this leaves in
different classes are then compared block by block, so no pair goes unseen.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.tables import map_batches, read_corpus, stored, text_runs
from storeroom.llm.words import mix, segment_reduce, shingle_hashes
from storeroom.operators.components import connected_components

BANDS = 14
ROWS = 4
# Bytes of text, about, whose shingles one task counts.
COUNTED_BYTES = 8_000_000
# Bytes of text, about, whose shingles are sorted at a time. The work space is many times the text.
SORTED_BYTES = 500_000
# IDF runs from 1 for a shingle in every document to 1 + IDF_RANGE for one in a single document. It is kept narrow because a
# large group of near copies makes its own shingles frequent; a wide range would then hide the group.
IDF_RANGE = 0.2
# Buckets of up to this many texts are compared pair by pair.
SMALL_BUCKET = 8
# Texts, and bytes of text, in a block of a crowded bucket. A task compares two blocks.
BLOCK = 256
BLOCK_BYTES = 4_000_000
POINTS = 1 << 16
# Bits in one bitmap of Spark's bitmap functions, and the most bitmaps that are broadcast: 8 MB.
BITMAP_BITS = 32_768
MAX_BITMAPS = 2_048


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, how often the text has them, and the texts' offsets in both."""
    runs = list(text_runs(texts, SORTED_BYTES)) or [(0, 0)]
    hashes, times, sizes = zip(*(sorted_shingles(texts[start:stop]) for start, stop in runs), strict=True)
    return np.concatenate(hashes), np.concatenate(times), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def sorted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As text_shingles, for texts that are sorted at once, but with how many shingles each text has."""
    hashes, offsets = shingle_hashes(texts)
    rows = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    places = np.flatnonzero(first)
    times = np.diff(np.append(places, len(hashes))).astype(np.int32)
    return hashes[places], times, np.bincount(rows[places], minlength=len(texts))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in order."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return hashes[new]


def tf_idf(times: np.ndarray, holders: np.ndarray, total: int) -> np.ndarray:
    """Weights of shingles that a text has ``times`` times and that ``holders`` of ``total`` documents have."""
    # TF is dampened, so that a line repeated many times doesn't outweigh the rest of its text.
    return (1 + np.log(times)) * (1 + IDF_RANGE * (1 - np.log(holders) / np.log(max(total, 2))))


def weighted_shingles(texts: pa.Array, holders: pa.Array, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their TF-IDF weights, and the texts' offsets in both; ``holders`` as from signatures."""
    hashes, times, offsets = text_shingles(texts)
    return hashes, tf_idf(times, np.frombuffer(b"".join(holders.to_pylist()), np.int32), total), offsets


def byte_planes(hashes: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: of sorted hashes, the high bytes then compress to little."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_byte_planes(planes: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def shingle_holders(dealt: DataFrame, parts: int) -> DataFrame:
    """(block, part, holders): for every shingle of a block of texts, how many of all documents have it.

    ``dealt`` has block and text. The shingles of a block are sorted and cut into ``parts`` ranges; equal ranges of
    all blocks meet in one task, which counts them and sends each block its numbers (int32) in the same order.
    """
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def cut(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = text_shingles(rows["text"].combine_chunks())[0]
        hashes.sort()
        numbers, shingles, docs = [], [], []
        for part, (start, stop) in enumerate(pairwise([0, *np.searchsorted(hashes, edges).tolist(), len(hashes)])):
            if stop > start:
                some, times = np.unique(hashes[start:stop], return_counts=True)
                numbers.append(part)
                shingles.append(byte_planes(some))
                docs.append(times.astype(np.int32).tobytes())
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * len(numbers), pa.int64()),
                "part": pa.array(numbers, pa.int64()),
                "shingles": pa.array(shingles, pa.binary()),
                "docs": pa.array(docs, pa.binary()),
            }
        )

    def count(rows: pa.Table) -> pa.Table:
        pieces = [from_byte_planes(piece.as_buffer()) for piece in rows["shingles"]]
        known = distinct(np.concatenate(pieces))
        total = np.zeros(len(known), np.int32)
        for piece, docs in zip(pieces, rows["docs"], strict=True):
            total[np.searchsorted(known, piece)] += np.frombuffer(docs.as_buffer(), np.int32)
        holders = [total[np.searchsorted(known, piece)].tobytes() for piece in pieces]
        return pa.table({"block": rows["block"], "part": rows["part"], "holders": pa.array(holders, pa.binary())})

    cuts = dealt.groupBy("block").applyInArrow(cut, "block long, part long, shingles binary, docs binary")
    return cuts.groupBy("part").applyInArrow(count, "block long, part long, holders binary")


class ConsistentSampler:
    """Improved consistent weighted sampling: for each of ``size`` samples, one shingle of the text.

    The random numbers of a shingle in a sample (two gamma, one uniform) are those of one of POINTS points that
    the shingle's hash picks, so the common weight's draws are looked up and not computed. Ties go by hash.
    """

    def __init__(self, size: int = BANDS * ROWS, seed: int = 7):
        random = np.random.default_rng(seed)
        self.size = size
        self.r, self.c = random.gamma(2, 1, (2, POINTS))
        self.beta = random.random(POINTS)
        self.usual = 1 + IDF_RANGE
        self.table = self._draw(np.arange(POINTS), np.full(POINTS, self.usual))

    def _draw(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The draw's size (smallest wins) as an integer of the same order."""
        r, beta = self.r[points], self.beta[points]
        steps = np.floor(np.log(weights) / r + beta)
        size = np.log(self.c[points]) - r * (steps - beta) - r
        bits = size.astype(np.float32).view(np.int32).astype(np.int64)
        bits = np.where(bits < 0, ~bits, bits | 1 << 31) & 0xFFFFFFFF  # floats below zero run backwards
        return bits.astype(np.uint64) << np.uint64(32)

    def bands(self, hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A key for each band (row) and text (column)."""
        out = np.zeros((BANDS, len(offsets) - 1), np.uint64)
        odd = np.flatnonzero(weights != self.usual)
        low = hashes & np.uint64(0xFFFFFFFF)
        for k in range(self.size):
            points = (hashes * np.uint64(2 * pow(0x9E3779B97F4A7C15, k + 1, 1 << 63) + 1) >> np.uint64(48)).astype(np.int64)
            draws = self.table[points]
            draws[odd] = self._draw(points[odd], weights[odd])
            out[k // ROWS] = mix(out[k // ROWS] + segment_reduce(np.minimum, draws | low, offsets, 0), k)
        return out


def signatures(docs: DataFrame, total: int, size: int) -> DataFrame:
    """(doc_id, node, bands, holders) for every row of ``docs``, which are ``total`` rows with ``size`` bytes of text.

    ``node`` is the text's digest and ``bands`` its keys, null without words. ``holders`` has for each distinct
    shingle of the text, in order, the number of documents that have it, as int32.
    """
    sampler = ConsistentSampler()
    blocks = size // COUNTED_BYTES + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("node"), "text")
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "node"), F.lit(blocks).cast("long")))

    def sign(texts: pa.Table, counted: pa.Table) -> pa.Table:
        column = texts["text"].combine_chunks()
        hashes, times, offsets = text_shingles(column)
        numbers = np.frombuffer(b"".join(counted.sort_by("part")["holders"].to_pylist()), np.int32)
        known = distinct(hashes)
        keys, held = [], []
        for start, stop in text_runs(column, SORTED_BYTES):
            own, bounds = slice(offsets[start], offsets[stop]), offsets[start : stop + 1] - offsets[start]
            holders = numbers[np.searchsorted(known, hashes[own])]
            bands = sampler.bands(hashes[own], tf_idf(times[own], holders, total), bounds).view(np.int64).T
            keys += [row if n else None for row, n in zip(bands.tolist(), np.diff(bounds), strict=True)]
            held += [holders[first:last].tobytes() for first, last in pairwise(bounds.tolist())]
        return pa.table(
            {"doc_id": texts["doc_id"], "node": texts["node"], "bands": pa.array(keys, pa.list_(pa.int64())), "holders": pa.array(held, pa.binary())}
        )

    counted = shingle_holders(dealt, blocks)
    signed = dealt.groupBy("block").cogroup(counted.groupBy("block"))
    return signed.applyInArrow(sign, f"doc_id {kind}, node binary, bands array<long>, holders binary")


def bucket_pairs(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b), a < b, of nodes that share a (band, value), and the keys of nodes in crowded buckets.

    Of a crowded bucket's pairs there are only those with its leaders.
    """
    sizes = keys.groupBy("band", "value").agg(F.count("*").alias("texts")).where("texts > 1")
    keys = stored(keys.join(sizes, ["band", "value"]), "band-keys")
    few, many = keys.where(F.col("texts") <= SMALL_BUCKET), keys.where(F.col("texts") > SMALL_BUCKET)
    other = few.select("band", "value", F.col("node").alias("b"))
    pairs = few.join(other, ["band", "value"]).where(F.col("node") < F.col("b")).select(F.col("node").alias("a"), "b")
    crowds = many.groupBy("node").agg(F.count("*").alias("crowds"), F.sum(F.log("texts")).alias("weight"))
    central = F.max_by("node", F.struct("crowds", "weight", "node"))
    picked = F.array(central, F.min("node"), F.min_by("node", F.xxhash64("node", "value")))
    leaders = many.join(crowds, "node").groupBy("band", "value").agg(F.array_distinct(picked).alias("leaders"))
    led = many.join(leaders, ["band", "value"]).select("node", F.explode("leaders").alias("leader")).where("node != leader")
    led = led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    return pairs.unionByName(led), many.select("band", "value", "node")


def candidate_pairs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b), a < b, of texts that agree on a band, and the (band, value, node) of crowded buckets.

    Within a crowded bucket every text is paired with three leaders only: the text in most crowded buckets,
    the smallest, and one more picked by hash. The texts of crowded buckets are then dealt anew by two bands
    at a time, so most texts that are alike without being like a leader meet in smaller buckets. What is
    left is for crowded_links.
    """
    pairs, crowded = bucket_pairs(nodes.select("node", F.posexplode("bands").alias("band", "value")))
    turned = F.concat(F.slice("bands", 2, BANDS), F.slice("bands", 1, 1))
    both = F.zip_with("bands", turned, lambda x, y: F.xxhash64(x, y))
    more, _ = bucket_pairs(nodes.join(crowded, "node", "left_semi").select("node", F.posexplode(both).alias("band", "value")))
    return pairs.unionByName(more).distinct(), crowded


def verified_pairs(pairs: DataFrame, texts: DataFrame, total: int, threshold: float) -> DataFrame:
    """The pairs whose texts have a weighted Jaccard similarity of ``threshold`` or more, with that ``similarity``.

    ``texts`` has one row a node, with its text and holders.
    """

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = []
        for start, stop in text_runs(batch.column(2), 2_000_000):
            left = weighted_shingles(batch.column(2)[start:stop], batch.column(4)[start:stop], total)
            right = weighted_shingles(batch.column(3)[start:stop], batch.column(5)[start:stop], total)
            values.append(weighted_jaccard(left, right))
        values = np.concatenate(values)
        keep = values >= threshold
        some = batch.filter(pa.array(keep))
        return pa.record_batch([*some.columns[:2], pa.array(values[keep])], names=["src", "dst", "similarity"])

    rows = (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"), F.col("holders").alias("holders_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"), F.col("holders").alias("holders_b")), "b")
        .select("a", "b", "text_a", "text_b", "holders_a", "holders_b")
    )
    return map_batches(rows, compare, "src binary, dst binary, similarity double")


def crowded_links(crowded: DataFrame, classes: DataFrame, texts: DataFrame, total: int, threshold: float) -> DataFrame:
    """Links (src, dst) between texts of one crowded bucket that are in different ``classes`` (node, component).

    ``texts`` has node, text, holders, bytes and bands. The largest class of a bucket and the other texts are cut into blocks;
    each block of other texts meets every block, and those of the largest class don't meet each other.
    """
    members = crowded.join(texts.select("node", "bytes"), "node").join(classes, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    parts = members.groupBy("band", "value", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    buckets = parts.groupBy("band", "value").agg(F.max(F.struct("n", "bytes", "component")).alias("main"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))

    def blocks(n, size):
        return F.ceil(F.greatest(n / BLOCK, size / BLOCK_BYTES)).cast("int")

    buckets = buckets.where("n > main.n").select(
        "band",
        "value",
        F.col("main.component").alias("main"),
        blocks(F.col("main.n"), F.col("main.bytes")).alias("main_blocks"),
        blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("other_blocks"),
    )
    main, deal = F.col("component") == F.col("main"), F.xxhash64("node", "band")
    own = F.when(main, F.col("other_blocks") + F.pmod(deal, "main_blocks")).otherwise(F.pmod(deal, "other_blocks")).cast("int")
    met = F.col("other_blocks") + F.when(main, 0).otherwise(F.col("main_blocks"))
    cells = (
        members.drop("bytes")
        .join(buckets, ["band", "value"])
        .select("band", "value", "node", "component", own.alias("own"), met.alias("met"))
        .join(texts.select("node", "text", "holders", "bands"), "node")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("met") - 1)).alias("other"))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("band", "value", "low", "high", "own", "node", "component", "text", "holders", "bands")
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        band, _, low, high = (part.as_py() for part in key)
        rows = rows.sort_by("own").combine_chunks()
        hashes, weights, offsets = weighted_shingles(rows["text"].combine_chunks(), rows["holders"], total)
        shingles, places = np.unique(hashes, return_inverse=True)
        sums = segment_reduce(np.add, weights, offsets, 0)
        bands = np.asarray(rows["bands"].combine_chunks().flatten()).reshape(len(rows), -1)[:, :band]
        kinds = np.unique(np.array(rows["component"].to_pylist(), object), return_inverse=True)[1]
        split = int(np.searchsorted(rows["own"].to_numpy(), high))
        mine, found = np.zeros(len(shingles)), []
        for i in range(len(rows) if low == high else split):
            first = i + 1 if low == high else split
            # Texts that agree on an earlier band too are compared in that band's bucket.
            open_pairs = (kinds[first:] != kinds[i]) & ~(bands[first:] == bands[i]).any(axis=1)
            open_pairs &= np.minimum(sums[first:], sums[i]) >= threshold * np.maximum(sums[first:], sums[i]) * (1 - 1e-9)
            if not open_pairs.any():
                continue
            own = slice(offsets[i], offsets[i + 1])
            mine[places[own]] = weights[own]
            rest = slice(offsets[first], None)
            shared = segment_reduce(np.add, np.minimum(mine[places[rest]], weights[rest]), offsets[first:] - offsets[first], 0)
            mine[places[own]] = 0
            alike = open_pairs & (shared >= threshold * (sums[first:] + sums[i] - shared))
            found += [(i, first + j) for j in np.flatnonzero(alike).tolist()]
        nodes = rows["node"].to_pylist()
        return pa.table({name: pa.array([nodes[pair[side]] for pair in found], pa.binary()) for side, name in enumerate(("src", "dst"))})

    return cells.groupBy("band", "value", "low", "high").applyInArrow(compare, "src binary, dst binary")


def weighted_jaccard(left: tuple, right: tuple) -> np.ndarray:
    """Row by row, the sum of smaller weights over the sum of larger ones."""
    (a, wa, oa), (b, wb, ob) = left, right
    n = len(oa) - 1
    keys = np.concatenate([a, b])
    rows = np.concatenate([np.repeat(np.arange(n), np.diff(oa)), np.repeat(np.arange(n), np.diff(ob))])
    weights = np.concatenate([wa, wb])
    order = np.lexsort((keys, rows))
    keys, rows, weights = keys[order], rows[order], weights[order]
    same = np.flatnonzero((keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1]))
    shared = np.bincount(rows[same], np.minimum(weights[same], weights[same + 1]), n)
    total = np.bincount(rows, weights, n) - shared
    return np.divide(shared, total, out=np.zeros(n), where=total > 0)


def likely_rows(rows: DataFrame, wanted: DataFrame, total: int) -> DataFrame:
    """The ``rows``, ``total`` in number, whose ``key`` is in ``wanted``, and a few others.

    It spares a join most of its rows before they are shuffled. Each wanted key (long) sets one bit of a bitmap with about 16
    bits a row. The bitmap stops growing at 8 MB; more of the other rows stay then.
    """
    size = min(total * 16 // BITMAP_BITS + 1, MAX_BITMAPS) * BITMAP_BITS
    slot = F.pmod("key", F.lit(size).cast("long"))
    number, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = wanted.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (number == F.col("number")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bitmaps), found, "left_semi")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, node, keeper) for every row of ``docs``, which has doc_id and text.

    Documents linked by a similarity of ``threshold`` or more, directly or through others, have one
    ``class_id``, the smallest doc_id among them. Null texts are empty. Equal texts are always in one class,
    also without words. ``node`` is the text's MD5 digest and ``keeper`` marks the one text of each class
    to keep, that of the smallest doc_id. Repeated rows stay repeated.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    signed = stored(signatures(docs, total, size), "signatures")
    nodes = stored(
        signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), *(F.any_value(name).alias(name) for name in ("bands", "holders"))),
        "distinct-texts",
    )
    pairs, crowded = candidate_pairs(nodes.where("bands IS NOT NULL"))
    pairs = stored(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = wanted.join(nodes.select("node", "first_id", "holders"), "node")
    named = docs.withColumn("node", F.unhex(F.md5("text"))).withColumn("key", F.xxhash64("doc_id", "node"))
    texts = likely_rows(named, wanted.select(F.xxhash64("first_id", "node").alias("key")), total).join(
        wanted.withColumnRenamed("node", "wanted"), (F.col("doc_id").eqNullSafe(F.col("first_id"))) & (F.col("node") == F.col("wanted"))
    )
    texts = stored(texts.select("node", "text", "holders").dropDuplicates(["node"]), "candidate-texts")
    links = stored(verified_pairs(pairs, texts, total, threshold), "links")
    classes = connected_components(links.select("src", "dst"))
    sized = texts.withColumn("bytes", F.octet_length("text")).join(nodes.select("node", "bands"), "node")
    more = stored(crowded_links(crowded, classes, sized, total, threshold), "crowded-links")
    classes = connected_components(classes.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(more))
    classes = classes.withColumnRenamed("component", "class_node")
    labelled = nodes.select("node", "first_id").join(classes, "node", "left").withColumn("class_node", F.coalesce("class_node", "node"))
    firsts = labelled.groupBy("class_node").agg(
        F.min("first_id").alias("class_id"), F.min_by("node", F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("keeper_node")
    )
    members = labelled.join(firsts, "class_node").select("node", "class_id", (F.col("node") == F.col("keeper_node")).alias("keeper"))
    return signed.select("doc_id", "node").join(members, "node").select("doc_id", "class_id", "node", "keeper")


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that of the smallest doc_id, with all its columns."""
    classes = near_duplicate_classes(docs, threshold).where(F.col("keeper") & F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = classes.select(F.xxhash64("doc_id", "node").alias("_row")).distinct()
    node = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    return docs.withColumn("_row", F.xxhash64("doc_id", node)).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, root, "documents")).select("doc_id", "class_id")
