"""Exact top-k search by inner product over integer vectors, with a uniform threshold in three phases.

A score is a sum over SLICES slices of the dimensions.
1. Every block of candidates lists its best partial scores, and their whole scores give each query a cutoff
   that its k-th best score can't be below.
2. The cutoff goes back to the blocks. A candidate that reaches it has a share of cutoff / SLICES or more in at
   least one slice, so only such candidates are collected.
3. Their scores are resolved exactly, and the k best of each query are kept.

Queries and candidates are dealt into a grid of blocks, so no task holds all of either.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.llm.tables import read_corpus, stored

SLICES = 2
QUERY_BLOCK = 4_000
CANDIDATE_BLOCK = 40_000
STRIP = 1_000  # candidates that give one entry each to phase 1


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The first two columns, ids and vectors, in single precision where that holds every possible score exactly."""
    vectors = np.asarray(table[1].combine_chunks().flatten(), np.float64).reshape(len(table), -1)
    largest = np.abs(vectors).max(initial=0) ** 2 * vectors.shape[1]
    return np.asarray(table[0]), vectors.astype(np.float32 if largest < 1 << 23 else np.float64)


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Inner products over each slice of the dimensions."""
    cuts = np.linspace(0, vectors.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


def search_blocks(queries: DataFrame, candidates: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Apply ``search`` to every block of queries with every block of candidates."""

    def run(_, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        return search(left, right)

    return queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(run, schema)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every query with all rows of ``vectors``.

    Both tables have vec_id and vec, arrays of whole numbers of one length. Rows with a query's own vec_id aren't its
    candidates. Ties go to the smaller vec_id; a query with fewer candidates has fewer rows. Repeated rows match as
    often as they occur; a repeated query has one list. Null ids take no part.
    """
    vectors, queries = (t.select("vec_id", "vec").where("vec_id IS NOT NULL") for t in (vectors, queries))
    queries = queries.dropDuplicates(["vec_id", "vec"])
    down, across = -(-queries.count() // QUERY_BLOCK) or 1, -(-vectors.count() // CANDIDATE_BLOCK) or 1

    def dealt(table: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        key, vector = table.columns
        block = F.pmod(F.xxhash64(key, vector), F.lit(n)).cast("int").alias(own)
        return table.select(key, vector, block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(queries.select(F.col("vec_id").alias("id"), F.col("vec").alias("wanted")), "q", down, "c", across)
    right = dealt(vectors, "c", across, "q", down)
    schema = "query_id long, vec_id long, score long"

    def result(query, ids, scores, k) -> pa.Table:
        keep = best(query, ids, scores, k)
        return pa.table({"query_id": query[keep], "vec_id": ids[keep], "score": scores[keep].astype(np.int64)})

    def blocks(left: pa.Table, right: pa.Table):
        query_ids, wanted = matrix(left)
        ids, found = matrix(right)
        for at in range(0, len(query_ids), 500):
            own = query_ids[at : at + 500]
            parts = partial_scores(wanted[at : at + 500], found)
            same = np.isin(ids, own)
            if same.any():
                columns = np.flatnonzero(same)
                rows, hits = np.nonzero(own[:, None] == ids[columns])
                for part in parts:
                    part[rows, columns[hits]] = -np.inf
            yield at, own, ids, parts

    def local_lists(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for _, own, ids, parts in blocks(left, right):
            total = sum(parts)
            strips = range(0, len(ids), STRIP)
            at = np.stack([part[:, s : s + STRIP].argmax(axis=1) + s for part in parts for s in strips], axis=1)
            at = np.sort(at, axis=1)
            scores = np.take_along_axis(total, at, 1)
            scores[:, 1:][at[:, 1:] == at[:, :-1]] = -np.inf
            real = np.isfinite(scores)
            query = np.broadcast_to(own[:, None], at.shape)[real]
            rows.append(result(query, ids[at[real]], scores[real], k))
        return pa.concat_tables(rows)

    listed = search_blocks(left, right, local_lists, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    cutoffs = stored(listed.withColumn("rank", rank).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff")), "cutoffs")
    limited = left.join(cutoffs, F.col("id") == F.col("query_id"), "left").select("id", "wanted", "q", "c", "cutoff")

    def sufficient(left: pa.Table, right: pa.Table) -> pa.Table:
        cutoff = left["cutoff"].to_numpy().astype(np.float64)
        cutoff[np.isnan(cutoff)] = -np.inf
        rows = []
        for at, own, ids, parts in blocks(left, right):
            least = cutoff[at : at + 500, None]
            share = (least / SLICES).astype(parts[0].dtype)
            query, column = np.nonzero(np.logical_or.reduce([part >= share for part in parts]))
            scores = sum(part[query, column].astype(np.float64) for part in parts)
            keep = np.isfinite(scores) & (scores >= least[query, 0])
            rows.append(result(own[query[keep]], ids[column[keep]], scores[keep], k))
        return pa.concat_tables(rows)

    found = search_blocks(limited, right, sufficient, schema)
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    """(vec_id, vec) with every component x as floor(256 * x). Null vectors, and those with nulls, NaN or infinities, are left out."""
    finite = ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return embeddings.where(F.col(column).isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vec"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every embedding whose vec_id is divisible by 50, among all others."""
    embeddings = read_corpus(spark, root, "embeddings")
    column = next(name for name, kind in embeddings.dtypes if kind.startswith("array"))
    vectors = whole_vectors(embeddings, column)
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
