"""How far the word use of a corpus' sources differs, source by source and word by word.

A word is a run of ASCII letters and other characters beyond ASCII. Each source is a
column of counts over its language's vocabulary. The vocabulary is ordered so that
words with equal counts in all sources lie together, and each column is run-length
encoded; two sources are compared run by run where their runs overlap, with the run's
length as weight. The work follows the number of runs and not that of words.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.llm.tables import map_batches, read_corpus, stored, text_runs

LEAST_DOCUMENTS = 10  # documents of its language that a word of the vocabulary is in, at least
TOP_TERMS = 10
UNIT = 1_000_000_000  # shares are whole numbers of billionths
KEPT_COUNTS = 400_000  # counts that a task holds before it passes them on
ENTRIES = 1_000_000  # counts that one task compares, about

_WORD_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c) in string.ascii_letters else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often each word occurs in each source, and in how many documents.

    Every task counts its own rows, so a source with many documents sends on few rows.
    """

    def rows(counts: dict, holders: dict) -> pa.RecordBatch:
        flat = [(lang, source, term.decode("utf-8", "replace"), n, holders[lang, source][term]) for (lang, source), some in counts.items() for term, n in some.items()]
        columns = list(zip(*flat, strict=True)) or [[]] * 5
        return pa.record_batch([*(pa.array(c, pa.string()) for c in columns[:3]), *(pa.array(c, pa.int64()) for c in columns[3:])], names=fields)

    def count(batches):
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for start, stop in text_runs(batch.column(2)):
                for lang, source, text in zip(*(column[start:stop].to_pylist() for column in batch.columns), strict=True):
                    words = text.translate(_WORD_BYTES).split()
                    counts[lang, source].update(words)
                    holders[lang, source].update(set(words))
                if sum(map(len, counts.values())) > KEPT_COUNTS:
                    yield rows(counts, holders)
                    counts.clear()
                    holders.clear()
        yield rows(counts, holders)

    fields = ["lang", "source", "term", "n", "docs"]
    texts = docs.select("lang", "source", F.col("text").cast("binary"))
    partial = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A word's smoothed share of all words, in billionths from 1."""
    whole = (count + 2).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", whole, (total + 2 * terms).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """How far two shares lie apart: the square of their difference by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has one row for each other source of the language, with the divergence of the two summed over the
    vocabulary. Part ``term`` has the ``top_terms`` words that a source uses more than its language does, by
    divergence. Ranks start at 1 and go by value, then by item. Null text, lang and source count as ''. A source
    without words has pairs too. Other columns play no part.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("in_lang"),
        F.sum("docs").alias("docs"),
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"),
    )
    terms = stored(terms.where(F.col("docs") >= least_documents).drop("docs"), "vocabulary")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    entries = terms.select("lang", "term", "in_lang", F.inline("counts"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]), "sources")

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    high = entries.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    high = high.select("lang", "source", F.lit("term").alias("part"), "item", divergence(F.col("p"), F.col("q")).alias("value"))
    high = high.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)

    pairs = pair_divergence(terms, groups).withColumn("rank", F.row_number().over(best))
    return high.unionByName(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank"))


def pair_divergence(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language.

    Words with equal counts in all sources are one row with their number. These rows are dealt out in blocks; each
    block is compared by itself, and the blocks' sums are added.
    """
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("words"))
    size = terms.agg(F.sum(F.size("counts"))).first()[0] or 0
    blocks = size // ENTRIES + 1
    # Both sides need blocks of one type: equal numbers of different types are sent to different tasks.
    alike = alike.withColumn("block", F.pmod(F.xxhash64("counts"), F.lit(blocks)).cast("long"))
    dealt = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def compare(runs: pa.Table, sources: pa.Table) -> pa.Table:
        # Sorted by counts, so that equal counts of the first sources lie together.
        rows = sorted(zip(runs["counts"].to_pylist(), runs["words"].to_pylist(), strict=True), key=lambda row: [(c["source"], c["n"]) for c in row[0]])
        ends = np.cumsum([0, *(words for _, words in rows)])
        held = defaultdict(lambda: ([], []))
        for place, (some, _) in enumerate(rows):
            for c in some:
                held[c["source"]][0].append(place)
                held[c["source"]][1].append(c["n"])
        names = sorted(sources["source"].to_pylist())
        of = {row["source"]: row["total"] + 2 * row["terms"] for row in sources.to_pylist()}
        columns = [encoded_column(*held[name], ends, of[name]) for name in names]
        out = [(a, b, run_divergence(columns[i], columns[j], int(ends[-1]))) for i, a in enumerate(names) for j, b in enumerate(names[:i])]
        lang = sources["lang"][0].as_py() if len(sources) else ""
        first, second, value = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "source": pa.array(first, pa.string()), "item": pa.array(second, pa.string()), "value": pa.array(value, pa.int64())})

    half = (
        alike.groupBy("lang", "block")
        .cogroup(dealt.groupBy("lang", "block"))
        .applyInArrow(compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    return half.select("lang", "value", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("two")).select(
        "lang", "two.source", "two.item", "value"
    )


def encoded_column(places: list[int], counts: list[int], ends: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, shares): a source's column as runs of equal shares. ``places`` holds the rows with a count; all others have none."""
    dense = np.zeros(len(ends) - 1, np.int64)
    dense[places] = counts
    new = np.ones(len(dense), bool)
    new[1:] = dense[1:] != dense[:-1]
    values, which = np.unique(dense[new], return_inverse=True)
    shares = np.array([UNIT * (int(count) + 2) // total + 1 for count in values], np.int64)
    return ends[:-1][new], shares[which]


def run_divergence(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """The divergence of two encoded columns, summed over their words."""
    starts = np.union1d(one[0], other[0])
    p, q = (shares[np.searchsorted(begin, starts, "right") - 1] for begin, shares in (one, other))
    return int(((p - q) * (p - q) // (p + q) * np.diff(np.append(starts, size))).sum()) if len(starts) else 0


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of all sources of the stored documents."""
    return source_divergence(read_corpus(spark, root, "documents"))


# Reference SQL (DuckDB) for document_source_divergence.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS in_lang FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), counts AS (
    SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), langs AS (SELECT lang, count(*) AS terms, sum(in_lang)::HUGEINT AS total FROM kept GROUP BY ALL),
sources AS (
    SELECT DISTINCT lang, source, coalesce(total, 0)::HUGEINT AS total, coalesce(terms, 0)::HUGEINT AS terms
    FROM docs LEFT JOIN (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL) USING (lang, source)
    LEFT JOIN (SELECT lang, terms FROM langs) USING (lang)
), shares AS (
    SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, 1 + 1000000000 * (coalesce(c.n, 0) + 2) // (s.total + 2 * s.terms) AS p,
           1 + 1000000000 * (k.in_lang + 2) // (l.total + 2 * l.terms) AS q
    FROM sources s JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN counts c USING (lang, source, term)
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL
    UNION ALL
    SELECT a.lang, a.source, 'pair', b.source, 0 FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source WHERE a.terms = 0
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
