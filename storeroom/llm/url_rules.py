"""Wildcard rules that allow or block web addresses.

All rules are simulated at once over each address by a bit-parallel automaton: every
character of every rule is one bit of a state that spans as many 64-bit words as the
rules need. One step shifts the state, keeps the bits whose character was read, and
lets wildcards stay where they are.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.tables import map_batches, read_corpus, text_runs
from storeroom.llm.words import utf8_column

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """``glob`` is held against ``.<host><path>``. ``*`` stands for any characters but ``/``, ``**`` for any at all."""

    name: str
    verdict: str
    glob: str


def site_rule(name: str, verdict: str) -> Rule:
    """A rule such as ``example.com/en/``: this host and all its subdomains, where the path starts with ``/en/``."""
    return Rule(name, verdict, f"*.{name}**")


# Sites judged by url_verdicts: one top-level domain in full, with English pages of one site blocked but for its www host.
SITE_RULES = (
    site_rule("com/", ALLOW),
    site_rule("example.com/en/", BLOCK),
    site_rule("www.example.com/en/", ALLOW),
    site_rule("net/es/", BLOCK),
    site_rule("net/fr/", BLOCK),
)


class RuleAutomaton:
    """Bit masks of a list of rules. Bit 0 of a rule is its start; each character of its glob adds one bit."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        starts, ends, reads, stays = [], [], [], []  # bits; (bit, byte) and (bit, bytes)
        bit = -1
        for rule in rules:
            bit += 1
            starts.append(bit)
            for i, part in enumerate(rule.glob.replace("**", "\0").encode().replace(b"*", b"\1")):
                if part > 1:
                    bit += 1
                    reads.append((bit, part))
                else:
                    stays.append((bit, slice(None) if part == 0 else [c for c in range(256) if c != ord("/")]))
            ends.append(bit)
        words = bit // 64 + 1
        self.start, self.open = np.zeros(words, np.uint64), np.full(words, ~np.uint64(0))
        self.step, self.stay = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        for at in starts:
            self.start[at // 64] |= np.uint64(1 << at % 64)
        for at, byte in reads:
            self.step[byte, at // 64] |= np.uint64(1 << at % 64)
        for at, kept in stays:
            self.stay[kept, at // 64] |= np.uint64(1 << at % 64)
            if at in ends and isinstance(kept, slice):  # whatever follows, the rule holds
                self.open[at // 64] &= ~np.uint64(1 << at % 64)
        self.ends = ends

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """For each text the position of the longest rule that fits all of it, the earlier of two equally long; -1 if none fits."""
        data, offsets = utf8_column(urls)
        at, stop = offsets[:-1].copy(), offsets[1:]
        states = np.tile(self.start, (len(urls), 1))
        rows = np.flatnonzero(at < stop)
        while len(rows):
            byte, state = data[at[rows]], states[rows]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = moved & self.step[byte] | state & self.stay[byte]
            states[rows] = state
            at[rows] += 1
            rows = rows[(at[rows] < stop[rows]) & (state & self.open).any(axis=1)]
        found = np.full(len(urls), -1)
        for i in sorted(range(len(self.rules)), key=lambda i: (len(self.rules[i].name), -i)):
            end = self.ends[i]
            found[(states[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)).astype(bool)] = i
        return found


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; '' where there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = ALLOW, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    The longest fitting rule decides. Where none fits, rule is null and the verdict ``otherwise``: rules name what
    to treat differently. Null addresses and those without ``://`` have neither host nor path, so no site rule fits.
    Repeated rows stay repeated; other columns are not carried on.
    """
    automaton = RuleAutomaton(rules)
    names = pa.array([rule.name for rule in rules], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), otherwise], pa.string())

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.concatenate([automaton.first_match(batch.column(3)[start:stop]) for start, stop in text_runs(batch.column(3))])
        rule = names.take(pa.array(found, mask=found < 0))
        return pa.record_batch([*batch.columns[:3], rule, verdicts.take(pa.array(found % len(verdicts)))], names=fields)

    fields = [id_column, "host", "path", "rule", "verdict"]
    kind = pages.schema[id_column].dataType.simpleString()
    parts = pages.select(id_column, url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    parts = parts.select(id_column, *(F.coalesce(part, F.lit("")).alias(part) for part in ("host", "path")))
    return map_batches(
        parts.withColumn("address", F.concat(F.lit("."), "host", "path")), judge, f"{id_column} {kind}, host string, path string, rule string, verdict string"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every stored page."""
    return judge_urls(read_corpus(spark, root, "pages"), SITE_RULES)


# Reference SQL (DuckDB) for url_verdicts.
URL_VERDICTS_SQL = r"""
WITH rest AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rest
), rules(host, path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE ends_with('.' || parts.host, '.' || r.host) AND starts_with(parts.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1
) best ON true
"""
