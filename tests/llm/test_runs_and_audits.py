"""Periodic runs against brute force; address rules and source divergence against SQL. All small texts are made up for the tests."""

import random

import pytest

from storeroom.llm.periodic_runs import collapse_runs, find_runs
from storeroom.llm.source_divergence import SOURCE_DIVERGENCE_SQL, document_source_divergence, source_divergence
from storeroom.llm.url_rules import SITE_RULES, URL_VERDICTS_SQL, Rule, judge_urls, url_verdicts
from tests.oracle import assert_same, duck


def runs_by_trial(text, periods, least):
    """Every period is tried at every place."""
    found = {}
    for period in range(1, len(text) // periods + 1):
        start = 0
        while start + period < len(text):
            stop = start
            while stop + period < len(text) and text[stop] == text[stop + period]:
                stop += 1
            if stop + period - start >= max(least, periods * period):
                found.setdefault((start, stop + period - start), period)  # a multiple of the period spans the same words
            start = stop + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_by_trial():
    chance = random.Random(3)
    for _ in range(1500):
        text = [chance.randrange(chance.choice([1, 2, 3])) for _ in range(chance.randrange(50))]
        if len(text) > 8 and chance.random() < 0.5:
            text[4:] = [text[4 + i % chance.choice([2, 3])] for i in range(len(text) - 4)]
        for periods, least in ((4, 6), (2, 1)):
            assert [tuple(run) for run in find_runs(text, periods, least).tolist()] == runs_by_trial(text, periods, least)


def test_runs_of_texts(spark):
    phrase = [f"w{i}" for i in range(300)]
    long = " ".join(["start", *phrase * 60, "end"])
    texts = ["no run here at all", "buy now " * 5 + "or \t never", "a a a a a", "a a\na a a a", "", None, long, "Ω é " * 4, "buy now " * 5 + "or \t never"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "x " * 7, "")]
    found = {row.doc_id: row for row in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert len(found) == len(rows)
    assert found[0].runs == [] and found[0].collapsed == texts[0]
    assert [tuple(run) for run in found[1].runs] == [(0, 10, 2)] and found[1].collapsed == "buy now or never"
    assert found[2].runs == [] and found[2].collapsed == texts[2]
    assert [tuple(run) for run in found[3].runs] == [(0, 6, 1)] and found[3].collapsed == "a"
    assert [(found[i].runs, found[i].collapsed) for i in (4, 5)] == [([], ""), ([], "")]
    assert [tuple(run) for run in found[6].runs] == [(1, 18000, 300)] and found[6].collapsed == " ".join(["start", *phrase, "end"])
    assert found[7].collapsed == "Ω é"
    assert found[8].runs == found[1].runs
    assert [tuple(run) for run in found[None].runs] == [(0, 7, 1)]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(url_verdicts, URL_VERDICTS_SQL), (document_source_divergence, SOURCE_DIVERGENCE_SQL)])
def test_matches_reference_sql(spark, data_dir, root_name, query, sql):
    root = f"{data_dir}/{root_name}"
    assert_same(query(spark, root), duck(root), sql)


def test_site_rules(spark):
    expected = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/?a=/b": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/x.net/es/": ("a.net", "/x.net/es/", None, "allow"),
        "http://a.net/es/#top": ("a.net", "/es/", "net/es/", "block"),
        "http://net/fr/é": ("net", "/fr/é", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a://b://c.net/es/": ("b:", "//c.net/es/", None, "allow"),
        "a.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a." * 50_000 + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(expected)], "page_id long, url string, host string")
    found = [tuple(row)[1:] for row in judge_urls(pages.repartition(2), SITE_RULES).orderBy("page_id").collect()]
    assert found == list(expected.values())
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0


def test_wildcards_and_many_rules(spark):
    rules = [Rule(f"other{i}", "block", f"*.other{i}.example/**") for i in range(200)]
    rules += [Rule("pdf", "block", "**.pdf"), Rule("one level", "block", ".a.example/*/print"), Rule("shop pages", "allow", ".a.example/shop/**.pdf")]
    urls = {"//a.example/x/y.pdf": "pdf", "//a.example/x/print": "one level", "//a.example/x/y/print": None, "//a.example/shop/b/c.pdf": "shop pages",
            "//www.other150.example/": "other150", "//a.example/y.pdf/": None}
    pages = spark.createDataFrame([(i, f"http:{url}") for i, url in enumerate(urls)], "page_id long, url string")
    assert [row.rule for row in judge_urls(pages, rules, "allow").orderBy("page_id").collect()] == list(urls.values())


def test_sources_without_words_and_null_columns(spark):
    rows = [("en", "a", "Cat cat dog", 1), ("en", "b", "cat", 1), ("en", "c", "12 !", 1), ("en", None, None, 1), (None, "a", "", 1), (None, "b", None, 1)]
    found = source_divergence(spark.createDataFrame(rows, "lang string, source string, text string, value long"), least_documents=1).collect()
    pairs = {(row.lang, row.source, row.item): row.value for row in found if row.part == "pair"}
    assert len(pairs) == 4 * 3 + 2
    assert pairs["", "a", "b"] == 0
    assert pairs["en", "c", ""] == 0  # neither has words
    share = {name: [1 + 10**9 * (n + 2) // (sum(counts) + 4) for n in counts] for name, counts in {"a": (2, 1), "b": (1, 0)}.items()}
    assert pairs["en", "a", "b"] == pairs["en", "b", "a"] == sum((p - q) ** 2 // (p + q) for p, q in zip(share["a"], share["b"], strict=True))
    assert [(row.source, row.item, row.rank) for row in found if row.part == "term"] == [("a", "dog", 1)]
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_sources_are_compared_in_whatever_task_they_land(spark):
    """Made-up words of ten languages, with every shuffle partition a task of its own."""
    rows = [(f"lang{i}", source, word) for i in range(10) for source, word in (("a", "cat cat dog"), ("b", "cat"))]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = source_divergence(spark.createDataFrame(rows, "lang string, source string, text string"), least_documents=1).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    share = [[1 + 10**9 * (n + 2) // (sum(counts) + 4) for n in counts] for counts in ((2, 1), (1, 0))]
    value = sum((p - q) ** 2 // (p + q) for p, q in zip(*share, strict=True))
    assert sorted((row.lang, row.source, row.value) for row in found if row.part == "pair") == [(f"lang{i}", source, value) for i in range(10) for source in "ab"]
